WITH masters AS (
    SELECT cluster_id AS master_id, count(DISTINCT id) AS member_count,
        last(customer_first_name ORDER BY run_ts, row_id) FILTER (trim(customer_first_name, ' ') <> '')
            AS customer_first_name,
        last(customer_middle_name ORDER BY run_ts, row_id) FILTER (trim(customer_middle_name, ' ') <> '')
            AS customer_middle_name,
        last(customer_last_name ORDER BY run_ts, row_id) FILTER (trim(customer_last_name, ' ') <> '')
            AS customer_last_name,
        last(customer_address ORDER BY run_ts, row_id) FILTER (trim(customer_address, ' ') <> '')
            AS customer_address,
        bool_or(id IN (SELECT id FROM latest_customer)) AS active_flag
    FROM src_customer
    JOIN customer_clusters ON customer_id = id
    GROUP BY cluster_id
),
moved_sales AS (
    SELECT cluster_id AS master_id, id, amount FROM current_sales JOIN customer_clusters USING (customer_id)
)
SELECT m.*, count(s.id) AS sale_count, coalesce(sum(s.amount), 0) AS amount
FROM masters m
LEFT JOIN moved_sales s USING (master_id)
GROUP BY ALL

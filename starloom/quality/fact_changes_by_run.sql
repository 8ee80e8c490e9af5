WITH loads AS (
    SELECT s.*, (store_id, product_id, customer_id, transaction_time, quantity, amount, discount) AS sale,
        st.version_no AS store, p.version_no AS product, c.version_no AS customer
    FROM screened_sales s
    JOIN store_states st ON st.run_ts = s.run_ts AND st.source_id = s.store_id AND st.active_flag
    JOIN product_states p ON p.run_ts = s.run_ts AND p.source_id = s.product_id AND p.active_flag
    LEFT JOIN customer_states c ON c.run_ts = s.run_ts AND c.source_id = s.customer_id AND c.active_flag
),
changes AS (
    SELECT n.run_ts, o.id IS NULL AS is_new, n.sale IS DISTINCT FROM o.sale AS sale,
        n.store_id = o.store_id AND n.store <> o.store AS store,
        n.product_id = o.product_id AND n.product <> o.product AS product,
        n.customer_id = o.customer_id AND n.customer IS DISTINCT FROM o.customer AS customer
    FROM loads n
    ASOF LEFT JOIN loads o ON o.id = n.id AND n.run_ts > o.run_ts
)
SELECT run_ts, count(*) FILTER (is_new) AS inserted, count(*) FILTER (sale AND NOT is_new) AS corrected,
    count(*) FILTER (store) AS store_moved, count(*) FILTER (product) AS product_moved,
    count(*) FILTER (customer) AS customer_moved
FROM runs
LEFT JOIN changes USING (run_ts)
GROUP BY run_ts

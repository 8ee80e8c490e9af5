WITH keyed AS (
    SELECT s.product_id, s.amount, v.subcategory_id_sk
    FROM current_sales s
    LEFT JOIN dwh_product v
        ON v.source_id = s.product_id AND v.start_date <= s.transaction_time
        AND coalesce(v.close_date, TIMESTAMP 'infinity') > s.transaction_time
    WHERE s.transaction_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY v.id_sk DESC) = 1
)
SELECT c.source_id AS was_subcategory_id, p.subcategory_id AS is_subcategory_id,
    count(*) AS sale_count, count(DISTINCT k.product_id) AS product_count, coalesce(sum(k.amount), 0) AS amount
FROM keyed k
LEFT JOIN dwh_subcategory c ON c.id_sk = k.subcategory_id_sk
LEFT JOIN current_product p ON p.id = k.product_id
GROUP BY ALL

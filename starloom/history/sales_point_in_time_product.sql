WITH keyed AS (
    SELECT s.id, s.product_id, s.transaction_time, count(v.id_sk) AS versions,
        max(v.id_sk) FILTER (
            v.start_date <= s.transaction_time AND (v.close_date IS NULL OR v.close_date > s.transaction_time)
        ) AS product_id_sk
    FROM current_sales s
    LEFT JOIN dwh_product v ON v.source_id = s.product_id
    GROUP BY ALL
)
SELECT k.id, k.product_id, k.transaction_time, k.product_id_sk, c.source_id AS subcategory_id,
    CASE
        WHEN k.transaction_time IS NULL THEN 'no_time'
        WHEN k.versions = 0 THEN 'unknown_product'
        WHEN k.product_id_sk IS NULL THEN 'no_version'
        ELSE 'matched'
    END AS status
FROM keyed k
LEFT JOIN dwh_product v ON v.id_sk = k.product_id_sk
LEFT JOIN dwh_subcategory c ON c.id_sk = v.subcategory_id_sk

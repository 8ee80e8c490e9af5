WITH month_ends AS (
    SELECT TIMESTAMP '2023-01-01' + to_months(n::INT) - INTERVAL 1 MICROSECOND AS month_end FROM range(1, 13) months(n)
)
SELECT strftime(month_end, '%Y-%m') AS month, v.source_id, v.id_sk, v.product_desc,
    c.source_id AS subcategory_id, c.subcategory_desc
FROM month_ends
JOIN dwh_product v ON v.start_date <= month_end AND (v.close_date IS NULL OR v.close_date > month_end)
LEFT JOIN dwh_subcategory c ON c.id_sk = v.subcategory_id_sk
QUALIFY v.id_sk = max(v.id_sk) OVER (PARTITION BY month_end, v.source_id)

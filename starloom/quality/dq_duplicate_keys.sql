WITH ids AS (
    SELECT run_ts, entity, id, count(*) AS row_count, count(DISTINCT (parent_id, texts)) AS variant_count,
        max(row_id) AS kept_row_id
    FROM dimension_rows
    GROUP BY ALL
    UNION ALL
    SELECT run_ts, 'sales', id, count(*),
        count(DISTINCT (store_id, product_id, customer_id, transaction_time, quantity, amount, discount)), max(row_id)
    FROM extracted_sales
    GROUP BY run_ts, id
)
SELECT run_ts, entity, id, row_count, variant_count, variant_count > 1 AS conflicting, kept_row_id
FROM ids
WHERE id IS NOT NULL AND row_count > 1

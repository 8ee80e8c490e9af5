WITH marked AS (
    SELECT *,
        id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1 AS counts,
        product_id IN (SELECT id FROM current_product) AS has_product
    FROM latest_sales
)
SELECT strftime(transaction_time, '%Y-%m') AS month, store_id,
    coalesce(sum(amount), 0) AS aggregate_amount,
    coalesce(sum(amount) FILTER (counts AND has_product), 0) AS fact_amount,
    coalesce(sum(amount) FILTER (counts AND NOT has_product), 0) AS no_product_amount,
    coalesce(sum(amount) FILTER (NOT counts), 0) AS surplus_amount,
    aggregate_amount = fact_amount AS balanced
FROM marked
WHERE store_id IN (SELECT id FROM current_store)
GROUP BY month, store_id

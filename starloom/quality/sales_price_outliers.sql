WITH priced AS (
    SELECT id, product_id, ((amount::DECIMAL(30, 2) * 200)::HUGEINT + quantity) // (2 * quantity::HUGEINT) AS cents
    FROM current_sales
    WHERE quantity > 0 AND amount > 0
),
usual AS (
    SELECT product_id, count(*) AS product_sales, list(cents ORDER BY cents)[(count(*) + 1) // 2] AS median_cents
    FROM priced
    GROUP BY product_id
)
SELECT id, product_id,
    (cents::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS unit_price,
    (median_cents::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS median_price,
    product_sales,
    CASE WHEN cents > 10 * median_cents THEN 'high' WHEN cents * 10 < median_cents THEN 'low' END AS direction
FROM priced
JOIN usual USING (product_id)
WHERE product_sales >= 5 AND direction IS NOT NULL

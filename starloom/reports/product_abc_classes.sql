WITH totals AS (
    SELECT p.id AS product_id, coalesce(sum(s.amount), 0) AS amount
    FROM current_product p
    LEFT JOIN current_sales s ON s.product_id = p.id
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(amount) OVER best_first AS so_far,
        sum(amount) OVER () AS total
    FROM totals
    WHERE amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount, position, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN position IS NULL THEN 'none'
        WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
        WHEN (so_far - amount) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM totals
LEFT JOIN ranked USING (product_id, amount)

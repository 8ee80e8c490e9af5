WITH totals AS (
    SELECT st.region_id, strftime(transaction_time, '%Y-%m') AS month, s.product_id, p.product_desc,
        coalesce(sum(amount), 0) AS amount, coalesce(sum(quantity), 0)::DECIMAL(38, 0) AS quantity
    FROM current_sales s
    JOIN current_store st ON st.id = s.store_id
    JOIN current_region r ON r.id = st.region_id
    JOIN current_product p ON p.id = s.product_id
    WHERE transaction_time IS NOT NULL
    GROUP BY ALL
)
SELECT region_id, month,
    row_number() OVER (PARTITION BY region_id, month ORDER BY amount DESC, product_id)::INT AS position,
    product_id, product_desc, amount, quantity
FROM totals
QUALIFY position <= 5

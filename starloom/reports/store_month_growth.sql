WITH totals AS (
    SELECT store_id, date_trunc('month', transaction_time) AS first_day, coalesce(sum(amount), 0) AS amount
    FROM current_sales
    WHERE transaction_time IS NOT NULL AND store_id IN (SELECT id FROM current_store)
    GROUP BY ALL
)
SELECT t.store_id, strftime(t.first_day, '%Y-%m') AS month, t.amount,
    m.amount AS previous_amount, y.amount AS year_ago_amount,
    CASE WHEN m.amount > 0 THEN (t.amount - m.amount)::DOUBLE / m.amount::DOUBLE END AS growth,
    sum(t.amount) OVER (PARTITION BY t.store_id, year(t.first_day) ORDER BY t.first_day) AS year_to_date,
    rank() OVER (PARTITION BY t.first_day ORDER BY t.amount DESC)::INT AS month_rank
FROM totals t
LEFT JOIN totals m ON m.store_id = t.store_id AND m.first_day = t.first_day - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.store_id = t.store_id AND y.first_day = t.first_day - INTERVAL 12 MONTH

WITH totals AS (
    SELECT strftime(transaction_time, '%Y-%m') AS month, store_id,
        sum(amount) AS amount, sum(discount) AS discount, s.run_ts
    FROM extracted_sales s
    SEMI JOIN counted_store st ON st.run_ts = s.run_ts AND st.id = s.store_id
    GROUP BY ALL
)
FROM totals
QUALIFY run_ts = max(run_ts) OVER (PARTITION BY month)

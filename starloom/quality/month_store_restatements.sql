WITH totals AS (
    SELECT s.run_ts, strftime(transaction_time, '%Y-%m') AS month, store_id, count(*) AS sales, sum(amount) AS amount
    FROM extracted_sales s
    SEMI JOIN counted_store st ON st.run_ts = s.run_ts AND st.id = s.store_id
    GROUP BY ALL
)
SELECT r.run_ts, t.month, t.store_id,
    coalesce(max(sales) FILTER (t.run_ts = r.previous_ts), 0) AS old_rows,
    coalesce(max(sales) FILTER (t.run_ts = r.run_ts), 0) AS new_rows,
    coalesce(max(amount) FILTER (t.run_ts = r.previous_ts), 0) AS old_amount,
    coalesce(max(amount) FILTER (t.run_ts = r.run_ts), 0) AS new_amount,
    new_amount - old_amount AS amount_change
FROM runs r
JOIN totals t ON t.run_ts IN (r.run_ts, r.previous_ts) AND t.month < strftime(r.previous_ts, '%Y-%m')
GROUP BY r.run_ts, t.month, t.store_id
HAVING old_rows <> new_rows OR old_amount <> new_amount

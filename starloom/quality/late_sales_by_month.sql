WITH arrivals AS (FROM counted_sales QUALIFY run_ts = min(run_ts) OVER (PARTITION BY id))
SELECT run_ts, strftime(transaction_time, '%Y-%m') AS month,
    count(*) AS late_sales,
    coalesce(sum(amount), 0) AS late_amount,
    count(DISTINCT store_id) AS store_count,
    max(run_ts::DATE - transaction_time::DATE)::INT AS max_days_late
FROM arrivals
JOIN runs USING (run_ts)
WHERE transaction_time < previous_ts
GROUP BY ALL

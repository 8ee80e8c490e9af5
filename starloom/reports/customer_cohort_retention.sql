WITH placed AS (
    SELECT *, min(transaction_time) OVER (PARTITION BY customer_id) AS first_time,
        strftime(first_time, '%Y-%m') AS cohort
    FROM current_sales
    WHERE transaction_time IS NOT NULL AND customer_id IN (SELECT id FROM current_customer)
),
cohorts AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY cohort)
SELECT cohort, date_diff('month', first_time, transaction_time)::INT AS months_since,
    count(DISTINCT customer_id) AS customers, cohort_size, customers / cohort_size AS retention,
    coalesce(sum(amount), 0) AS amount
FROM placed
JOIN cohorts USING (cohort)
GROUP BY cohort, months_since, cohort_size

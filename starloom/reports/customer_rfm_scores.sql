WITH habits AS (
    SELECT customer_id, (max(run_ts)::DATE - max(transaction_time)::DATE)::INT AS recency_days,
        count(DISTINCT (store_id, transaction_time)) AS frequency, coalesce(sum(amount), 0) AS monetary
    FROM current_sales
    WHERE transaction_time <= run_ts AND customer_id IN (SELECT id FROM current_customer)
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM habits

WITH receipts AS (
    SELECT DISTINCT customer_id, store_id, transaction_time AS paid_at
    FROM src_sales
    WHERE customer_id IS NOT NULL AND transaction_time IS NOT NULL
),
marked AS (
    SELECT *,
        paid_at > lag(paid_at) OVER (PARTITION BY customer_id, store_id ORDER BY paid_at) + INTERVAL 30 MINUTE
            AS arrives
    FROM receipts
),
numbered AS (
    SELECT *, count(*) FILTER (arrives) OVER (PARTITION BY customer_id, store_id ORDER BY paid_at) AS visit_no
    FROM marked
)
SELECT customer_id, store_id, min(paid_at) AS visit_start, max(paid_at) AS visit_end, count(*) AS receipts
FROM numbered
GROUP BY customer_id, store_id, visit_no

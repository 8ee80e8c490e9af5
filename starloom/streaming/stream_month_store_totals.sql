WITH newest AS (
    FROM src_sales
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, row_id DESC) = 1
)
SELECT strftime(transaction_time, '%Y-%m') AS month, store_id, count(*) AS sale_count,
    coalesce(sum(amount), 0) AS amount, coalesce(sum(discount), 0) AS discount
FROM newest
GROUP BY ALL

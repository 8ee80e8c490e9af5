SELECT s.id AS source_id, s.store_id, s.product_id, c.id AS customer_id,
    s.transaction_time, s.quantity, s.amount, s.discount,
    if(s.id IS NULL, s.run_ts, min(s.run_ts) OVER (PARTITION BY s.id)) AS load_date
FROM screened_sales s
LEFT JOIN counted_customer c ON c.run_ts = s.run_ts AND c.id = s.customer_id
WHERE s.reason IS NULL
QUALIFY s.id IS NULL OR s.run_ts = max(s.run_ts) OVER (PARTITION BY s.id)

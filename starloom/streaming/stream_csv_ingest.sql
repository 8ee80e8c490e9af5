SELECT record_id AS first_record_id, count(*) OVER (PARTITION BY record_text) AS copies,
    id, store_id, product_id, customer_id, transaction_time, quantity, amount, discount
FROM typed_sales_records
WHERE status = 'ok'
QUALIFY record_id = min(record_id) OVER (PARTITION BY record_text)

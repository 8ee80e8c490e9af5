SELECT run_ts, row_id, id, store_id, product_id, transaction_time, amount, reason
FROM screened_sales
WHERE reason IS NOT NULL

WITH named AS (UNPIVOT extracted_sales ON store_id, product_id, customer_id INTO NAME column_name VALUE missing_id)
SELECT n.run_ts, column_name, missing_id, count(*) AS row_count, sum(amount) AS amount,
    min(transaction_time) AS first_time, max(transaction_time) AS last_time
FROM named n
ANTI JOIN dimension_rows d ON d.run_ts = n.run_ts AND d.entity || '_id' = n.column_name AND d.id = n.missing_id
GROUP BY ALL

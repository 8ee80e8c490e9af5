SELECT s.run_ts, strftime(transaction_time, '%Y-%m') AS month, store_id,
    round(sum(amount))::DECIMAL(38, 0) AS amount, round(sum(discount))::DECIMAL(38, 0) AS discount
FROM extracted_sales s
SEMI JOIN counted_store st ON st.run_ts = s.run_ts AND st.id = s.store_id
GROUP BY ALL

SELECT s.id AS source_id, s.store_id, s.product_id,
    (SELECT max(c.id) FROM src_customer c WHERE c.run_ts = s.run_ts AND c.id = s.customer_id) AS customer_id,
    s.transaction_time, s.quantity, s.amount, s.discount,
    min(s.run_ts) OVER (PARTITION BY s.id) AS load_date, s.run_ts AS updated_ts
FROM src_sales s
SEMI JOIN src_store st ON st.run_ts = s.run_ts AND st.id = s.store_id
SEMI JOIN src_product p ON p.run_ts = s.run_ts AND p.id = s.product_id
WHERE s.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.run_ts DESC, s.row_id DESC) = 1

WITH packed AS (
    SELECT run_ts, id,
        struct_pack(store_id, product_id, customer_id, transaction_time, quantity, amount, discount) AS sale
    FROM counted_sales
),
carried AS (SELECT r.run_ts, id, sale FROM packed p JOIN runs r ON r.previous_ts = p.run_ts)
SELECT run_ts, id,
    CASE WHEN o.sale IS NULL THEN 'insert' WHEN n.sale IS NULL THEN 'delete' ELSE 'update' END AS operation,
    unnest(coalesce(n.sale, o.sale))
FROM packed n
FULL JOIN carried o USING (run_ts, id)
WHERE n.sale IS DISTINCT FROM o.sale

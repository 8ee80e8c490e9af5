SELECT id AS source_id, row_number() OVER (ORDER BY min(run_ts), id) AS id_sk, min(run_ts) AS first_run_ts
FROM counted_sales
GROUP BY id

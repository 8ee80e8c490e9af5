SELECT id AS source_id, customer_first_name, customer_middle_name, customer_last_name, customer_address,
    min(run_ts) OVER (PARTITION BY id) AS first_seen, run_ts AS last_seen,
    count(*) OVER (PARTITION BY id)::INT AS runs_seen, run_ts = (FROM latest_run) AS active_flag
FROM counted_customer
QUALIFY run_ts = max(run_ts) OVER (PARTITION BY id)

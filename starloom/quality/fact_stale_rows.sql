WITH last_loads AS (
    FROM screened_sales
    WHERE reason IS NULL AND id IS NOT NULL
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY id)
)
SELECT l.id AS source_id, l.run_ts AS last_loaded, l.store_id, l.product_id, l.transaction_time, l.amount,
    if(n.id IS NULL, 'deleted', n.reason) AS reason
FROM last_loads l
LEFT JOIN (FROM screened_sales WHERE run_ts = (FROM latest_run)) n ON n.id = l.id
WHERE l.run_ts < (FROM latest_run)

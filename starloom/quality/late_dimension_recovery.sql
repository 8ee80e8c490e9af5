WITH arrivals AS (FROM screened_sales WHERE id IS NOT NULL QUALIFY run_ts = min(run_ts) OVER (PARTITION BY id)),
first_loads AS (FROM screened_sales WHERE reason IS NULL QUALIFY run_ts = min(run_ts) OVER (PARTITION BY id))
SELECT a.id AS source_id, a.run_ts AS first_seen, a.store_id, a.product_id, l.run_ts AS first_loaded,
    (
        SELECT count(*)::INT FROM screened_sales s WHERE s.id = a.id AND (l.run_ts IS NULL OR s.run_ts < l.run_ts)
    ) AS rejected_runs,
    CASE
        WHEN l.id IS NULL THEN 'waiting'
        WHEN l.store_id = a.store_id AND l.product_id = a.product_id THEN 'dimension_arrived'
        ELSE 'sale_corrected'
    END AS outcome
FROM arrivals a
LEFT JOIN first_loads l ON l.id = a.id
WHERE a.reason IS NOT NULL

WITH last_loads AS (
    FROM screened_sales
    WHERE reason IS NULL AND id IS NOT NULL
    QUALIFY run_ts = max(run_ts) OVER (PARTITION BY id)
)
SELECT l.id AS source_id,
    sv.source_id AS store_id, sv.version_no AS store_version, sv.active_flag AS store_active,
    pv.source_id AS product_id, pv.version_no AS product_version, pv.active_flag AS product_active,
    cv.source_id AS customer_id, cv.version_no AS customer_version, cv.active_flag AS customer_active
FROM last_loads l
JOIN store_states s ON s.run_ts = l.run_ts AND s.source_id = l.store_id
JOIN store_versions sv ON sv.source_id = s.source_id AND sv.version_no = s.version_no
JOIN product_states p ON p.run_ts = l.run_ts AND p.source_id = l.product_id
JOIN product_versions pv ON pv.source_id = p.source_id AND pv.version_no = p.version_no
LEFT JOIN customer_states c ON c.run_ts = l.run_ts AND c.source_id = l.customer_id AND c.active_flag
LEFT JOIN customer_versions cv ON cv.source_id = c.source_id AND cv.version_no = c.version_no

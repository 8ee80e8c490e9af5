-- The fact as a rebuild would leave it after each run.
WITH rebuilds AS (
    SELECT st.run_no, s.run_ts, s.id AS source_id, s.store_id, st.version_no AS store_version,
        s.product_id, p.version_no AS product_version, c.source_id AS customer_id, c.version_no AS customer_version,
        transaction_time, quantity, amount, discount
    FROM counted_sales s
    JOIN store_states st ON st.run_ts = s.run_ts AND st.source_id = s.store_id AND st.active_flag
    JOIN product_states p ON p.run_ts = s.run_ts AND p.source_id = s.product_id AND p.active_flag
    LEFT JOIN customer_states c ON c.run_ts = s.run_ts AND c.source_id = s.customer_id AND c.active_flag
),
contents AS (SELECT *, row(*COLUMNS(* EXCLUDE (run_no, run_ts))) AS content FROM rebuilds)
SELECT n.* EXCLUDE (run_no, run_ts, content),
    max(n.run_ts) FILTER (o.source_id IS NULL) OVER sale AS load_date,
    max(n.run_ts) FILTER (o.content IS DISTINCT FROM n.content) OVER sale AS updated_ts
FROM contents n
LEFT JOIN contents o ON o.source_id = n.source_id AND o.run_no = n.run_no - 1
WINDOW sale AS (PARTITION BY n.source_id)
QUALIFY n.run_ts = (FROM latest_run)

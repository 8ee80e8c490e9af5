WITH numbers AS (
    SELECT 'country' AS entity, run_ts, row_id FROM src_country
    UNION ALL SELECT 'region', run_ts, row_id FROM src_region
    UNION ALL SELECT 'store', run_ts, row_id FROM src_store
    UNION ALL SELECT 'category', run_ts, row_id FROM src_category
    UNION ALL SELECT 'subcategory', run_ts, row_id FROM src_subcategory
    UNION ALL SELECT 'product', run_ts, row_id FROM src_product
    UNION ALL SELECT 'customer', run_ts, row_id FROM src_customer
    UNION ALL SELECT 'sales', run_ts, row_id FROM src_sales
),
-- Each landed row beside the one before it.
steps AS (
    SELECT *, lag(run_ts) OVER line AS from_ts, row_id::HUGEINT - lag(row_id) OVER line - 1 AS skipped
    FROM numbers
    WINDOW line AS (PARTITION BY entity ORDER BY run_ts, row_id)
)
SELECT r.run_ts, t.target AS entity,
    min(row_id) FILTER (s.run_ts = r.run_ts) AS first_row_id,
    max(row_id) FILTER (s.run_ts = r.run_ts) AS last_row_id,
    count(*) FILTER (s.run_ts = r.run_ts) AS row_count,
    count(*) FILTER (s.run_ts = r.run_ts AND skipped = -1) AS resent_rows,
    coalesce(sum(greatest(skipped, 0)) FILTER (from_ts = r.run_ts AND s.run_ts = r.run_ts), 0) AS missing_rows,
    sum(greatest(skipped, 0)) FILTER (from_ts < r.run_ts AND s.run_ts >= r.run_ts) AS missing_before,
    sum(greatest(skipped, 0)) FILTER (from_ts <= r.run_ts AND s.run_ts > r.run_ts) AS missing_after
FROM runs r
JOIN targets t ON t.target <> 'month_store'
LEFT JOIN steps s ON s.entity = t.target
GROUP BY r.run_ts, t.target

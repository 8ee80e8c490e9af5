WITH counted AS (
    FROM dimension_rows QUALIFY row_number() OVER (PARTITION BY entity, run_ts, id ORDER BY row_id DESC) = 1
),
carried AS (SELECT c.* REPLACE (r.run_ts AS run_ts) FROM counted c JOIN runs r ON r.previous_ts = c.run_ts),
debuts AS (SELECT entity, id, min(run_ts) AS debut FROM counted GROUP BY ALL)
SELECT run_ts, entity, id,
    CASE
        WHEN n.row_id IS NULL THEN 'missing'
        WHEN o.row_id IS NOT NULL THEN 'changed'
        WHEN run_ts = debut THEN 'new'
        ELSE 'returned'
    END AS change,
    CASE WHEN change = 'changed' THEN o.texts IS DISTINCT FROM n.texts END AS text_changed,
    CASE WHEN change = 'changed' THEN o.parent_id IS DISTINCT FROM n.parent_id END AS parent_changed
FROM counted n
FULL JOIN carried o USING (run_ts, entity, id)
JOIN debuts USING (entity, id)
WHERE change <> 'changed' OR text_changed OR parent_changed

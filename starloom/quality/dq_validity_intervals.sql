WITH classified AS (
    SELECT entity, id_sk,
        unnest([
            CASE WHEN start_date IS NULL THEN 'no_start' END,
            CASE WHEN active_flag IS NULL THEN 'no_flag' END,
            CASE WHEN active_flag AND close_date IS NOT NULL THEN 'active_but_closed' END,
            CASE WHEN NOT active_flag AND close_date IS NULL THEN 'inactive_but_open' END,
            CASE WHEN close_date < start_date THEN 'ends_before_start' END
        ]) AS problem,
        source_id
    FROM standing_versions
)
FROM classified WHERE problem IS NOT NULL
UNION
SELECT a.entity, a.id_sk, 'overlap', a.source_id
FROM standing_versions a
JOIN standing_versions b ON b.entity = a.entity AND b.source_id = a.source_id AND b.id_sk <> a.id_sk
WHERE a.start_date IS NOT NULL AND b.start_date IS NOT NULL
    AND greatest(a.start_date, b.start_date) < least(a.close_date, b.close_date, TIMESTAMP 'infinity')

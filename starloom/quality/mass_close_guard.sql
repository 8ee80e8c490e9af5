WITH id_sets AS (SELECT entity, run_ts, list(DISTINCT id) AS ids FROM dimension_rows GROUP BY ALL),
compared AS (
    SELECT r.run_ts, t.target AS entity, coalesce(earlier.ids, []) AS old_ids, coalesce(later.ids, []) AS new_ids
    FROM runs r
    JOIN targets t ON t.is_dimension
    LEFT JOIN id_sets earlier ON earlier.entity = t.target AND earlier.run_ts = r.previous_ts
    LEFT JOIN id_sets later ON later.entity = t.target AND later.run_ts = r.run_ts
)
SELECT run_ts, entity, len(old_ids) AS previous_ids, len(new_ids) AS current_ids,
    previous_ids - len(list_intersect(old_ids, new_ids)) AS closing_ids,
    current_ids - len(list_intersect(old_ids, new_ids)) AS opening_ids,
    closing_ids / nullif(previous_ids, 0) AS closing_share,
    current_ids = 0 OR closing_ids * 100 > previous_ids * 5 AS alert
FROM compared

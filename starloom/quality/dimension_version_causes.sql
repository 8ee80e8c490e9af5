SELECT s.entity, s.source_id, s.version_no, s.run_ts AS created_ts,
    CASE
        WHEN s.version_no = 1 THEN 'new'
        WHEN NOT earlier.active_flag THEN 'returned'
        WHEN earlier.parent[1] = s.parent[1] THEN 'cascade'
        ELSE 'moved'
    END AS cause
FROM dimension_states s
JOIN dimension_states earlier
    ON earlier.entity = s.entity AND earlier.source_id = s.source_id AND earlier.run_no = s.run_no - 1
WHERE s.version_no > earlier.version_no AND s.entity IN ('region', 'store', 'subcategory', 'product')

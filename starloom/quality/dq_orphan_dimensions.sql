WITH links(entity, parent) AS (
    VALUES ('region', 'country'), ('store', 'region'), ('subcategory', 'category'), ('product', 'subcategory')
),
orphans AS (
    SELECT c.run_ts, c.entity, l.parent, c.id, c.parent_id, count(*) AS row_count
    FROM dimension_rows c
    JOIN links l USING (entity)
    ANTI JOIN dimension_rows p ON p.entity = l.parent AND p.id = c.parent_id AND p.run_ts = c.run_ts
    WHERE c.parent_id IS NOT NULL
    GROUP BY ALL
)
SELECT o.* EXCLUDE (parent),
    EXISTS (FROM dimension_rows p WHERE p.entity = o.parent AND p.id = o.parent_id AND p.run_ts < o.run_ts)
        AS parent_seen_before
FROM orphans o

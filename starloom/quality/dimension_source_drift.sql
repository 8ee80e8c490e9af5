WITH source(entity, id, parent_id, description) AS (
    SELECT 'store', id, region_id, store_desc FROM current_store
    UNION ALL SELECT 'product', id, subcategory_id, product_desc FROM current_product
)
SELECT s.entity, s.source_id, s.texts[1] AS stored_desc, e.description AS source_desc,
    s.parent[1] AS stored_parent_id, e.parent_id AS source_parent_id,
    stored_desc IS DISTINCT FROM source_desc AS desc_differs,
    stored_parent_id IS DISTINCT FROM source_parent_id AS parent_differs
FROM dimension_states s
JOIN source e ON e.entity = s.entity AND e.id = s.source_id
WHERE s.run_ts = (FROM latest_run) AND (desc_differs OR parent_differs)

SELECT s.source_id AS store_id, s.version_no AS store_version, s.texts[1] AS store_desc,
    r.source_id AS region_id, r.version_no AS region_version, r.texts[1] AS region_desc,
    c.source_id AS country_id, c.version_no AS country_version, c.texts[1] AS country_desc,
    coalesce(s.active_flag AND r.active_flag AND c.active_flag, false) AS path_active
FROM store_versions s
LEFT JOIN region_versions r ON r.source_id = s.parent_id AND r.version_no = s.parent_version
LEFT JOIN country_versions c ON c.source_id = r.parent_id AND c.version_no = r.parent_version

SELECT source_id, version_no, parent_id AS country_id, parent_version AS country_version,
    texts[1] AS region_desc, start_date, close_date, active_flag
FROM region_versions

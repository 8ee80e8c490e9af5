SELECT source_id, version_no, parent_id AS region_id, parent_version AS region_version,
    texts[1] AS store_desc, start_date, close_date, active_flag
FROM store_versions

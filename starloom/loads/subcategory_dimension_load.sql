SELECT source_id, version_no, parent_id AS category_id, parent_version AS category_version,
    texts[1] AS subcategory_desc, start_date, close_date, active_flag
FROM subcategory_versions

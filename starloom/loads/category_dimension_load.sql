SELECT source_id, version_no, texts[1] AS category_desc, start_date, close_date, active_flag
FROM category_versions

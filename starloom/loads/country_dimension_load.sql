SELECT source_id, version_no, texts[1] AS country_desc, start_date, close_date, active_flag
FROM country_versions

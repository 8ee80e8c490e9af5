SELECT source_id, version_no, parent_id AS subcategory_id, parent_version AS subcategory_version,
    texts[1] AS product_desc, start_date, close_date, active_flag
FROM product_versions

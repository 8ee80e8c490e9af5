SELECT source_id, version_no, texts[1] AS customer_first_name, texts[2] AS customer_middle_name,
    texts[3] AS customer_last_name, texts[4] AS customer_address, start_date, close_date, active_flag
FROM customer_versions

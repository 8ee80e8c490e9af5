SELECT * EXCLUDE (file_name, record_text)
FROM typed_sales_records

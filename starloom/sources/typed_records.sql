-- The raw sales records, each with its status and, if that is ok, its typed values.
sales_fields AS (
    SELECT *, [nullif(nullif(field, ''), '\N') FOR field IN string_split(record_text, ',')] AS f
    FROM export_records
    WHERE source_table = 'SALES'
),
classified_sales_fields AS (
    SELECT *,
        CASE
            WHEN len(f) <> 8 THEN 'field_count'
            WHEN false IN [regexp_full_match(field, '-?[0-9]{1,18}') FOR field IN [f[1], f[2], f[3], f[4], f[6]]]
                OR false IN [regexp_full_match(field, '-?[0-9]{1,18}(\.[0-9]{1,2})?') FOR field IN f[7:8]]
                OR NOT regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                OR left(try_cast(f[5] AS TIMESTAMP)::VARCHAR, 19) IS DISTINCT FROM left(f[5], 19)
                THEN 'bad_value'
            WHEN f[2] IS NULL OR f[3] IS NULL THEN 'missing_required'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN f END AS v
    FROM sales_fields
),
typed_sales_records AS (
    SELECT file_name, record_text, record_id, status,
        v[1]::BIGINT AS id, v[2]::BIGINT AS store_id, v[3]::BIGINT AS product_id, v[4]::BIGINT AS customer_id,
        v[5]::TIMESTAMP AS transaction_time, v[6]::BIGINT AS quantity,
        v[7]::DECIMAL(20, 2) AS amount, v[8]::DECIMAL(20, 2) AS discount
    FROM classified_sales_fields
)

WITH split AS (
    SELECT record_id, record_text,
        [
            regexp_replace(nullif(nullif(field, ''), '\N'), '(?s)\\(.)', '\1', 'g')
            FOR field IN regexp_extract_all(record_text || ',', '(?s)((?:[^,\\]|\\.)*),', 1)
        ] AS f
    FROM export_records
    WHERE source_table = 'CUSTOMER'
),
classified AS (
    SELECT record_id,
        CASE
            WHEN (length(record_text) - length(rtrim(record_text, '\'))) % 2 = 1 THEN 'bad_escape'
            WHEN len(f) <> 5 THEN 'field_count'
            WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '-?[0-9]{1,18}') THEN 'bad_id'
            WHEN list_max([length(field) FOR field IN f]) > 256 THEN 'too_long'
            ELSE 'ok'
        END AS status,
        CASE WHEN status = 'ok' THEN f END AS v
    FROM split
)
SELECT record_id, status, v[1]::BIGINT AS id, v[2] AS customer_first_name, v[3] AS customer_middle_name,
    v[4] AS customer_last_name, v[5] AS customer_address
FROM classified

WITH cells AS (
    SELECT entity, row_id,
        unnest(if(
            entity = 'customer',
            ['customer_first_name', 'customer_middle_name', 'customer_last_name', 'customer_address'],
            [entity || '_desc']
        )) AS column_name,
        run_ts, id, length(unnest(texts))::INT AS char_count, if(entity = 'category', 1024, 256) AS max_chars
    FROM dimension_rows
)
SELECT DISTINCT *
FROM cells
WHERE char_count > max_chars

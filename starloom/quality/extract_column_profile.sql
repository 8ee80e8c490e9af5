WITH source_columns AS (
    SELECT replace(table_name, 'src_', '') AS entity, column_name, data_type
    FROM information_schema.columns
    WHERE starts_with(table_name, 'src_') AND column_name NOT IN ('row_id', 'run_ts')
),
all_rows AS (
    SELECT 'country' AS entity, * FROM latest_country
    UNION ALL BY NAME SELECT 'region' AS entity, * FROM latest_region
    UNION ALL BY NAME SELECT 'store' AS entity, * FROM latest_store
    UNION ALL BY NAME SELECT 'category' AS entity, * FROM latest_category
    UNION ALL BY NAME SELECT 'subcategory' AS entity, * FROM latest_subcategory
    UNION ALL BY NAME SELECT 'product' AS entity, * FROM latest_product
    UNION ALL BY NAME SELECT 'customer' AS entity, * FROM latest_customer
    UNION ALL BY NAME SELECT 'sales' AS entity, * FROM latest_sales
),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM all_rows) ON COLUMNS(* EXCLUDE (entity)) INTO NAME column_name VALUE cell
),
sizes AS (SELECT entity, count(*) AS size FROM all_rows GROUP BY entity)
SELECT entity, column_name,
    coalesce(any_value(size), 0) AS row_count,
    row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    min(try_cast(cell AS DECIMAL(38, 2))) FILTER (data_type <> 'VARCHAR') AS min_number,
    max(try_cast(cell AS DECIMAL(38, 2))) FILTER (data_type <> 'VARCHAR') AS max_number,
    min(try_cast(cell AS TIMESTAMP)) FILTER (data_type = 'TIMESTAMP') AS min_time,
    max(try_cast(cell AS TIMESTAMP)) FILTER (data_type = 'TIMESTAMP') AS max_time,
    max(length(cell)::INT) FILTER (data_type = 'VARCHAR') AS max_chars
FROM source_columns
LEFT JOIN sizes USING (entity)
LEFT JOIN cells USING (entity, column_name)
GROUP BY entity, column_name

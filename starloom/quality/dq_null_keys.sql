WITH key_columns(entity, column_name, required) AS (
    VALUES ('country', 'id', true), ('region', 'id', true), ('region', 'country_id', false),
        ('store', 'id', true), ('store', 'region_id', false),
        ('category', 'id', true), ('subcategory', 'id', true), ('subcategory', 'category_id', false),
        ('product', 'id', true), ('product', 'subcategory_id', false), ('customer', 'id', true),
        ('sales', 'id', true), ('sales', 'store_id', true), ('sales', 'product_id', true),
        ('sales', 'customer_id', false)
),
all_rows AS (FROM dimension_rows UNION ALL BY NAME SELECT 'sales' AS entity, * FROM extracted_sales)
SELECT r.run_ts, k.entity, k.column_name,
    count(e.row_id) AS row_count,
    row_count - count(
        CASE k.column_name
            WHEN 'id' THEN e.id
            WHEN 'store_id' THEN e.store_id
            WHEN 'product_id' THEN e.product_id
            WHEN 'customer_id' THEN e.customer_id
            ELSE e.parent_id
        END
    ) AS null_rows,
    k.required,
    k.required AND null_rows > 0 AS violated
FROM runs r
JOIN key_columns k ON true
LEFT JOIN all_rows e ON e.run_ts = r.run_ts AND e.entity = k.entity
GROUP BY r.run_ts, k.entity, k.column_name, k.required

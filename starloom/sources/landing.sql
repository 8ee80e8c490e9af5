-- The runs in order, each with its predecessor.
runs AS (
    SELECT run_ts, row_number() OVER (ORDER BY run_ts) AS run_no, lag(run_ts) OVER (ORDER BY run_ts) AS previous_ts
    FROM load_runs
),
latest_run AS (SELECT max(run_ts) AS run_ts FROM load_runs),
-- The extracts of all seven dimensions in one shape.
dimension_rows AS (
    SELECT 'country' AS entity, run_ts, row_id, id, NULL::BIGINT AS parent_id, [country_desc] AS texts
    FROM extracted_country
    UNION ALL SELECT 'region', run_ts, row_id, id, country_id, [region_desc] FROM extracted_region
    UNION ALL SELECT 'store', run_ts, row_id, id, region_id, [store_desc] FROM extracted_store
    UNION ALL SELECT 'category', run_ts, row_id, id, NULL, [category_desc] FROM extracted_category
    UNION ALL SELECT 'subcategory', run_ts, row_id, id, category_id, [subcategory_desc] FROM extracted_subcategory
    UNION ALL SELECT 'product', run_ts, row_id, id, subcategory_id, [product_desc] FROM extracted_product
    UNION ALL
    SELECT 'customer', run_ts, row_id, id, NULL,
        [customer_first_name, customer_middle_name, customer_last_name, customer_address]
    FROM extracted_customer
),
standing_versions AS (
    SELECT 'subcategory' AS entity, * RENAME (category_id_sk AS parent_sk, subcategory_desc AS description)
    FROM dwh_subcategory
    UNION ALL BY NAME
    SELECT 'product' AS entity, * RENAME (subcategory_id_sk AS parent_sk, product_desc AS description)
    FROM dwh_product
),
-- The sales that each run tries to load, with the reason why it cannot.
screened_sales AS (
    SELECT s.*,
        CASE
            WHEN st.id IS NULL AND p.id IS NULL THEN 'unknown_both'
            WHEN st.id IS NULL THEN 'unknown_store'
            WHEN p.id IS NULL THEN 'unknown_product'
        END AS reason
    FROM (FROM counted_sales UNION ALL FROM extracted_sales WHERE id IS NULL) s
    LEFT JOIN counted_store st ON st.run_ts = s.run_ts AND st.id = s.store_id
    LEFT JOIN counted_product p ON p.run_ts = s.run_ts AND p.id = s.product_id
),
basket_lines AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY store_id, transaction_time, customer_id) AS basket, product_id
    FROM current_sales
    WHERE quantity > 0 AND transaction_time IS NOT NULL
)

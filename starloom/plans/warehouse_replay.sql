dimension_states AS (
    SELECT 'country' AS entity, * FROM country_states
    UNION ALL SELECT 'region', * FROM region_states
    UNION ALL SELECT 'store', * FROM store_states
    UNION ALL SELECT 'category', * FROM category_states
    UNION ALL SELECT 'subcategory', * FROM subcategory_states
    UNION ALL SELECT 'product', * FROM product_states
    UNION ALL SELECT 'customer', * FROM customer_states
),
targets AS (
    SELECT target, target NOT IN ('sales', 'month_store') AS is_dimension
    FROM unnest([
        'country', 'region', 'store', 'category', 'subcategory', 'product', 'customer', 'sales', 'month_store'
    ]) AS names(target)
),
-- Every row of the nine targets, with the run that added it and the money it holds in the end.
stored_rows AS (
    SELECT entity AS target, run_ts, NULL::DECIMAL(38, 2) AS amount
    FROM dimension_states
    WHERE step IN ('open', 'version')
    UNION ALL
    SELECT 'sales', min(run_ts), last(amount ORDER BY run_ts)
    FROM screened_sales
    WHERE reason IS NULL AND id IS NOT NULL
    GROUP BY id
    UNION ALL
    SELECT 'sales', run_ts, amount FROM screened_sales WHERE reason IS NULL AND id IS NULL
    UNION ALL
    SELECT 'month_store', s.run_ts, round(sum(amount))::DECIMAL(38, 2)
    FROM extracted_sales s
    SEMI JOIN counted_store st ON st.run_ts = s.run_ts AND st.id = s.store_id
    GROUP BY s.run_ts, strftime(transaction_time, '%Y-%m'), store_id
)

WITH extracts AS (
    SELECT entity AS target, id, NULL AS amount FROM dimension_rows WHERE run_ts = (FROM latest_run)
    UNION ALL SELECT 'sales', id, amount FROM latest_sales
),
loaded_ids AS (
    SELECT entity AS target, id FROM dimension_rows
    UNION ALL SELECT 'sales', id FROM screened_sales WHERE reason IS NULL
),
names AS (
    SELECT *,
        CASE target
            WHEN 'sales' THEN '_F_SALES_TRXN_B'
            WHEN 'month_store' THEN '_F_AGG_SLS_PLC_MONTH_T'
            ELSE '_D_' || upper(target) || '_LU'
        END AS name
    FROM targets
)
SELECT layer, layer || name AS table_name, count(e.target) AS row_count, count(DISTINCT id) AS distinct_ids,
    NULL::BIGINT AS active_rows, if(is_dimension, NULL, coalesce(sum(amount), 0)) AS amount
FROM unnest(['STG', 'TMP']) AS layers(layer)
JOIN names n ON n.target <> 'month_store'
LEFT JOIN extracts e ON e.target = n.target
GROUP BY layer, name, is_dimension
UNION ALL
SELECT 'TGT', 'DWH' || name,
    (SELECT count(*) FROM stored_rows s WHERE s.target = n.target),
    if(n.target = 'month_store', NULL, (SELECT count(DISTINCT id) FROM loaded_ids l WHERE l.target = n.target)),
    if(is_dimension, (SELECT count(DISTINCT id) FROM extracts e WHERE e.target = n.target), NULL),
    if(is_dimension, NULL, (SELECT coalesce(sum(amount), 0) FROM stored_rows s WHERE s.target = n.target))
FROM names n

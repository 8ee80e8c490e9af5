WITH measured AS (
    SELECT entity, id,
        len(texts) - list_count(texts)
            + (parent_id IS NULL AND entity IN ('region', 'store', 'subcategory', 'product'))::INT AS nulls,
        list_sum([length(text) FOR text IN texts]) AS chars,
        NULL::DECIMAL(20, 2) AS amount
    FROM dimension_rows
    WHERE run_ts = (FROM latest_run)
    UNION ALL
    SELECT 'sales', id,
        6 - list_count([id, customer_id, epoch(transaction_time), quantity, amount, discount]),
        0, amount
    FROM latest_sales
)
SELECT unnest(['STG', 'TMP']) || if(is_dimension, '_D_' || upper(target) || '_LU', '_F_SALES_TRXN_B') AS table_name,
    count(entity) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    coalesce(sum(nulls), 0)::BIGINT AS null_values,
    coalesce(sum(chars), 0)::BIGINT AS text_chars,
    CASE WHEN NOT is_dimension THEN coalesce(sum(amount), 0) END AS amount
FROM targets
LEFT JOIN measured ON entity = target
WHERE target <> 'month_store'
GROUP BY target, is_dimension

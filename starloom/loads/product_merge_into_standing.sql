WITH members AS (
    SELECT p.*,
        (SELECT max(id_sk) FROM dwh_subcategory s WHERE s.source_id = p.subcategory_id AND s.active_flag) AS parent_sk
    FROM current_product p
),
classified AS (
    SELECT d.*, m.parent_sk, m.product_desc AS new_desc, (FROM latest_run) AS now,
        (d.active_flag AND d.product_desc <> m.product_desc) IS TRUE AS renamed,
        (d.active_flag AND NOT renamed AND (m.id IS NULL OR d.subcategory_id_sk <> m.parent_sk)) IS TRUE AS closes
    FROM dwh_product d
    LEFT JOIN members m ON m.id = d.source_id
),
revised AS (
    SELECT id_sk AS old_id_sk, source_id,
        if(renamed, parent_sk, subcategory_id_sk) AS subcategory_id_sk,
        if(renamed, new_desc, product_desc) AS product_desc,
        if(renamed, now, start_date) AS start_date,
        if(closes, now, close_date) AS close_date,
        if(closes, false, active_flag) AS active_flag
    FROM classified
)
FROM revised
UNION ALL
SELECT NULL, id, parent_sk, product_desc, run_ts, NULL, true
FROM members
WHERE id NOT IN (SELECT source_id FROM revised WHERE active_flag)

WITH members AS (
    SELECT p.*,
        (SELECT max(id_sk) FROM dwh_subcategory s WHERE s.source_id = p.subcategory_id AND s.active_flag) AS parent_sk
    FROM current_product p
)
SELECT coalesce(d.source_id, m.id) AS source_id, d.id_sk,
    CASE
        WHEN d.id_sk IS NULL THEN if(m.id IN (SELECT source_id FROM dwh_product), 'reopen', 'insert')
        WHEN m.id IS NULL THEN 'close'
        WHEN d.product_desc <> m.product_desc THEN 'overwrite'
        WHEN d.subcategory_id_sk <> m.parent_sk THEN 'version'
        ELSE 'keep'
    END AS action,
    d.subcategory_id_sk AS old_parent_sk, m.parent_sk AS new_parent_sk
FROM (FROM dwh_product WHERE active_flag) d
FULL JOIN members m ON m.id = d.source_id

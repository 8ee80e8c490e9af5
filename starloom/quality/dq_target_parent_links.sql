SELECT p.id_sk, p.source_id, p.subcategory_id_sk,
    CASE
        WHEN p.subcategory_id_sk IS NOT NULL AND s.id_sk IS NULL THEN 'unknown_parent'
        WHEN p.active_flag AND p.subcategory_id_sk IS NULL THEN 'no_parent'
        WHEN p.active_flag AND s.active_flag IS NOT TRUE THEN 'inactive_parent'
    END AS problem,
    (SELECT max(a.id_sk) FROM dwh_subcategory a WHERE a.source_id = s.source_id AND a.active_flag) AS current_parent_sk
FROM dwh_product p
LEFT JOIN dwh_subcategory s ON s.id_sk = p.subcategory_id_sk
WHERE problem IS NOT NULL

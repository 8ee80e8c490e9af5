SELECT entity, source_id, count(*) AS active_count, list(id_sk ORDER BY id_sk) AS active_keys,
    count(DISTINCT (parent_sk, description)) > 1 AS conflicting
FROM standing_versions
WHERE active_flag
GROUP BY ALL
HAVING count(*) > 1

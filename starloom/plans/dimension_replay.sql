-- Each member's newest version after each run. A parent version is the pair of its id and number.
${entity}_states AS (
    SELECT DISTINCT 0::BIGINT AS run_no, NULL::TIMESTAMP AS run_ts, id AS source_id, 'wait' AS step, 0 AS version_no,
        NULL::BIGINT[] AS parent, NULL::VARCHAR[] AS texts,
        NULL::TIMESTAMP AS start_date, NULL::TIMESTAMP AS close_date, false AS active_flag
    FROM counted_$entity
    UNION ALL
    SELECT next_no, now, source_id, next_step, version_no + (next_step IN ('open', 'version'))::INT,
        if(next_step IN ('open', 'overwrite', 'version'), new_parent, parent),
        if(next_step IN ('open', 'overwrite', 'version'), new_texts, texts),
        if(next_step IN ('open', 'overwrite', 'version'), now, start_date),
        CASE next_step WHEN 'close' THEN now WHEN 'wait' THEN close_date END,
        next_step NOT IN ('close', 'wait')
    FROM (
        SELECT s.*, r.run_no AS next_no, r.run_ts AS now, e.texts AS new_texts,
            CASE WHEN p.active_flag THEN [p.source_id, p.version_no] END AS new_parent,
            CASE
                WHEN e.id IS NULL THEN if(s.active_flag, 'close', 'wait')
                WHEN NOT s.active_flag THEN 'open'
                WHEN list_contains([pair[1] <> pair[2] FOR pair IN list_zip(s.texts, e.texts)], true) THEN 'overwrite'
                WHEN s.parent <> new_parent THEN 'version'
                ELSE 'keep'
            END AS next_step
        FROM ${entity}_states s
        JOIN runs r ON r.run_no = s.run_no + 1
        LEFT JOIN (SELECT run_ts, id, $parent_id AS parent_id, [$texts] AS texts FROM counted_$entity) e
            ON e.run_ts = r.run_ts AND e.id = s.source_id
        LEFT JOIN $parent_states p ON p.run_no = r.run_no AND p.source_id = e.parent_id
    )
),
-- Each version as it last stood. One that has a successor is closed by then at the latest.
${entity}_versions AS (
    SELECT s.source_id, s.version_no, s.parent[1] AS parent_id, s.parent[2]::INT AS parent_version, s.texts,
        s.start_date, coalesce(s.close_date, successor.run_ts) AS close_date,
        s.active_flag AND successor.run_ts IS NULL AS active_flag
    FROM ${entity}_states s
    LEFT JOIN ${entity}_states successor ON successor.source_id = s.source_id AND successor.run_no = s.run_no + 1
    WHERE s.version_no > 0 AND successor.version_no IS DISTINCT FROM s.version_no
)

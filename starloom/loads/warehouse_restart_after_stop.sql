WITH last_steps AS (FROM dimension_states WHERE run_ts = (FROM latest_run))
SELECT t.target,
    (SELECT count(*) FROM stored_rows s WHERE s.target = t.target) AS total_rows,
    CASE WHEN t.is_dimension THEN
        (SELECT count(*) FROM last_steps WHERE entity = t.target AND active_flag)
    END AS active_rows,
    CASE WHEN t.is_dimension THEN
        (SELECT count(*) FROM last_steps WHERE entity = t.target AND step IN ('close', 'version'))
    END AS closed_last_run,
    CASE WHEN NOT t.is_dimension THEN
        (SELECT coalesce(sum(s.amount), 0) FROM stored_rows s WHERE s.target = t.target)
    END AS amount
FROM targets t

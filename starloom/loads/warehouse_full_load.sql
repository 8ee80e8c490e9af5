SELECT r.run_ts, t.target,
    if(
        t.is_dimension,
        (SELECT count(*) FROM dimension_rows e WHERE e.entity = t.target AND e.run_ts = r.run_ts),
        (SELECT count(*) FROM extracted_sales e WHERE e.run_ts = r.run_ts)
    ) AS extract_rows,
    (SELECT count(*) FROM stored_rows s WHERE s.target = t.target AND s.run_ts = r.run_ts) AS inserted_rows,
    (SELECT count(*) FROM stored_rows s WHERE s.target = t.target AND s.run_ts <= r.run_ts) AS total_rows,
    CASE WHEN t.is_dimension THEN
        (SELECT count(*) FROM dimension_states s WHERE s.entity = t.target AND s.run_ts = r.run_ts AND s.active_flag)
    END AS active_rows
FROM runs r, targets t

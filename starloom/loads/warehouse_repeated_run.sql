SELECT t.target,
    (SELECT count(*) FROM stored_rows s WHERE s.target = t.target) AS rows_before,
    CASE t.target
        WHEN 'sales' THEN
            (SELECT count(*) FROM screened_sales WHERE run_ts = (FROM latest_run) AND id IS NULL AND reason IS NULL)
        WHEN 'month_store' THEN
            (SELECT count(*) FROM stored_rows WHERE run_ts = (FROM latest_run) AND target = 'month_store')
        ELSE 0
    END AS inserted_rows,
    0::BIGINT AS changed_rows,
    0::BIGINT AS removed_rows
FROM targets t

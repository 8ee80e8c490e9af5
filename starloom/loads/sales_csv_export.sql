SELECT * EXCLUDE (row_id, run_ts)
FROM latest_sales

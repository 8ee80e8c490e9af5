SELECT file_name,
    count(*) AS record_count,
    count(*) FILTER (status <> 'ok') AS bad_records,
    min(record_id) FILTER (status <> 'ok') AS first_bad_record_id,
    bad_records = 0 AS accepted,
    CASE WHEN accepted THEN coalesce(sum(amount), 0) END AS staged_amount
FROM typed_sales_records
GROUP BY file_name

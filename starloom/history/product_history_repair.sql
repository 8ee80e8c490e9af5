WITH cut AS (
    SELECT *,
        least(close_date, lead(start_date) OVER (PARTITION BY source_id ORDER BY start_date, id_sk)) AS earliest_end,
        if(earliest_end < start_date, start_date, earliest_end) AS new_close
    FROM dwh_product
    WHERE start_date IS NOT NULL
)
SELECT id_sk, source_id, start_date, new_close AS close_date, new_close IS NULL AS active_flag,
    (new_close, new_close IS NULL) IS DISTINCT FROM (cut.close_date, cut.active_flag) AS repaired
FROM cut

WITH counted AS (FROM src_product QUALIFY row_number() OVER (PARTITION BY id, run_ts ORDER BY row_id DESC) = 1),
moves AS (
    FROM counted
    WHERE subcategory_id IS NOT NULL
    QUALIFY subcategory_id IS DISTINCT FROM lag(subcategory_id) OVER (PARTITION BY id ORDER BY run_ts)
)
SELECT id AS source_id, (row_number() OVER history)::INT AS version_no, subcategory_id,
    run_ts AS start_date, lead(run_ts) OVER history AS close_date
FROM moves
WINDOW history AS (PARTITION BY id ORDER BY run_ts)

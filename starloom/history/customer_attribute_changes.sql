WITH counted AS (
    FROM dimension_rows
    WHERE entity = 'customer'
    QUALIFY row_number() OVER (PARTITION BY run_ts, id ORDER BY row_id DESC) = 1
),
cells AS (
    SELECT r.run_ts, n.id,
        unnest(['customer_first_name', 'customer_middle_name', 'customer_last_name', 'customer_address'])
            AS column_name,
        unnest(o.texts) AS old_value, unnest(n.texts) AS new_value
    FROM runs r
    JOIN counted n ON n.run_ts = r.run_ts
    JOIN counted o ON o.run_ts = r.previous_ts AND o.id = n.id
)
SELECT *, bool_or((old_value <> new_value) IS TRUE) OVER (PARTITION BY run_ts, id) AS detected
FROM cells
WHERE old_value IS DISTINCT FROM new_value

-- While a customer keeps the same values run after run, the run's number and the row's rise together.
WITH stretches AS (
    SELECT *,
        run_no - row_number() OVER (
            PARTITION BY id, customer_first_name, customer_middle_name, customer_last_name, customer_address
            ORDER BY run_no
        ) AS stretch
    FROM counted_customer
    JOIN runs USING (run_ts)
),
versions AS (
    SELECT id, stretch, customer_first_name, customer_middle_name, customer_last_name, customer_address,
        min(run_ts) AS start_date, max(run_ts) AS last_seen
    FROM stretches
    GROUP BY ALL
)
SELECT id AS source_id, row_number() OVER (PARTITION BY id ORDER BY start_date)::INT AS version_no,
    customer_first_name, customer_middle_name, customer_last_name, customer_address,
    start_date, run_ts AS close_date, run_ts IS NULL AS active_flag
FROM versions
LEFT JOIN runs ON previous_ts = last_seen

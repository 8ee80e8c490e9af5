-- One entity's rows: of all runs and of the latest, each with repeats and with one row per id.
extracted_$entity AS (FROM src_$entity WHERE run_ts IN (SELECT run_ts FROM load_runs)),
counted_$entity AS (
    FROM extracted_$entity
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_ts, id ORDER BY row_id DESC) = 1
),
latest_$entity AS (FROM extracted_$entity WHERE run_ts = (SELECT max(run_ts) FROM load_runs)),
current_$entity AS (FROM counted_$entity WHERE run_ts = (SELECT max(run_ts) FROM load_runs))

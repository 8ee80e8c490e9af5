WITH sale_days AS (
    SELECT DISTINCT store_id, transaction_time::DATE AS sale_day, run_ts::DATE AS today
    FROM current_sales
    WHERE sale_day < today AND store_id IN (SELECT id FROM current_store)
),
calendar AS (
    SELECT store_id, today, count(*) AS selling_days,
        unnest(range(min(sale_day), today, INTERVAL 1 DAY))::DATE AS sale_day
    FROM sale_days
    GROUP BY store_id, today
),
silent AS (
    SELECT *, sale_day - row_number() OVER (PARTITION BY store_id ORDER BY sale_day)::INT AS stretch
    FROM calendar
    ANTI JOIN sale_days USING (store_id, sale_day)
),
stretches AS (
    SELECT store_id, selling_days, min(sale_day) AS first_day, max(sale_day) AS last_day, count(*)::INT AS silent_days,
        last_day + 1 = today AS ongoing, NOT ongoing AND silent_days > 5 * 365 AS clock_suspect
    FROM silent
    GROUP BY store_id, stretch, selling_days, today
),
judged AS (
    SELECT *, 1 + (
        SELECT coalesce(sum(silent_days), 0) FROM stretches o
        WHERE o.store_id = s.store_id AND o.first_day <> s.first_day AND NOT o.clock_suspect
    ) AS elsewhere
    FROM stretches s
)
SELECT * EXCLUDE (selling_days, elsewhere), pow(elsewhere / (elsewhere + selling_days), silent_days) AS chance
FROM judged
WHERE chance < 0.001

WITH marked AS (
    SELECT p.*,
        (
            p.product_desc IS NOT DISTINCT FROM lag(p.product_desc) OVER history
            AND c.source_id = lag(c.source_id) OVER history
            AND epoch_us(p.start_date) - epoch_us(lag(p.close_date) OVER history) BETWEEN 0 AND 60000000
        ) IS NOT TRUE AS begins
    FROM dwh_product p
    LEFT JOIN dwh_subcategory c ON c.id_sk = p.subcategory_id_sk
    WINDOW history AS (PARTITION BY p.source_id ORDER BY p.id_sk)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY source_id ORDER BY id_sk) AS span_no FROM marked)
SELECT id_sk, source_id, min(id_sk) OVER span AS kept_sk, count(*) OVER span AS span_versions,
    first_value(start_date) OVER span AS span_start, last_value(close_date) OVER span AS span_close
FROM numbered
WINDOW span AS (PARTITION BY source_id, span_no ORDER BY id_sk ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)

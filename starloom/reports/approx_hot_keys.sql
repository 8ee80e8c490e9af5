WITH named AS (UNPIVOT src_sales ON store_id, product_id, customer_id INTO NAME column_name VALUE key_value)
SELECT column_name, key_value, count(*) AS estimated_rows,
    sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS total_rows
FROM named
GROUP BY column_name, key_value
QUALIFY estimated_rows * 100 >= total_rows

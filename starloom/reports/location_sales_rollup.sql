SELECT strftime(transaction_time, '%Y-%m') AS month,
    CASE grouping(c.id, r.id, st.id) WHEN 0 THEN 'store' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all' END
        AS level,
    c.id AS country_id, r.id AS region_id, st.id AS store_id,
    count(*) AS sale_count, sum(quantity)::DECIMAL(38, 0) AS quantity, sum(amount) AS amount, sum(discount) AS discount
FROM current_sales s
JOIN current_store st ON st.id = s.store_id
LEFT JOIN current_region r ON r.id = st.region_id
LEFT JOIN current_country c ON c.id = r.country_id
GROUP BY month, ROLLUP (c.id, r.id, st.id)

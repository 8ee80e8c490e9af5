WITH placed AS (
    SELECT year(transaction_time)::INT AS year, country.id AS country_id, category.id AS category_id,
        customer_id, coalesce(amount, 0) AS amount, coalesce(discount, 0) AS discount
    FROM current_sales s
    JOIN current_store store ON store.id = s.store_id
    LEFT JOIN current_region region ON region.id = store.region_id
    LEFT JOIN current_country country ON country.id = region.country_id
    JOIN current_product product ON product.id = s.product_id
    LEFT JOIN current_subcategory subcategory ON subcategory.id = product.subcategory_id
    LEFT JOIN current_category category ON category.id = subcategory.category_id
)
SELECT grouping(year) = 0 AS by_year, grouping(country_id) = 0 AS by_country, grouping(category_id) = 0 AS by_category,
    year, country_id, category_id, count(*) AS sale_count, count(DISTINCT customer_id) AS customers,
    sum(amount) AS amount, sum(discount) AS discount,
    sum(discount)::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS discount_rate
FROM placed
GROUP BY CUBE (year, country_id, category_id)
HAVING count(*) > 0

SELECT s.id, strftime(s.transaction_time, '%Y-%m') AS month, s.transaction_time,
    store_desc, region_desc, country_desc, product_desc, subcategory_desc, category_desc,
    customer.id AS customer_id, customer_last_name, customer_address,
    quantity, amount, discount, amount::DECIMAL(38, 2) - coalesce(discount, 0) AS net_amount
FROM current_sales s
JOIN current_store store ON store.id = s.store_id
LEFT JOIN current_region region ON region.id = store.region_id
LEFT JOIN current_country country ON country.id = region.country_id
JOIN current_product product ON product.id = s.product_id
LEFT JOIN current_subcategory subcategory ON subcategory.id = product.subcategory_id
LEFT JOIN current_category category ON category.id = subcategory.category_id
LEFT JOIN current_customer customer ON customer.id = s.customer_id

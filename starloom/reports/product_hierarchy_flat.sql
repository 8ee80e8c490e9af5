SELECT p.id AS product_id, p.product_desc, s.id AS subcategory_id, s.subcategory_desc,
    c.id AS category_id, c.category_desc, c.id IS NOT NULL AS complete
FROM current_product p
LEFT JOIN current_subcategory s ON s.id = p.subcategory_id
LEFT JOIN current_category c ON c.id = s.category_id

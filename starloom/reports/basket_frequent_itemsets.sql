WITH RECURSIVE all_baskets AS (SELECT count(DISTINCT basket) FROM basket_lines),
occurrences AS (
    SELECT basket, [product_id] AS products, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM basket_lines
    UNION ALL
    SELECT o.basket, list_append(o.products, l.product_id), count(*) OVER (PARTITION BY o.products, l.product_id)
    FROM occurrences o
    JOIN basket_lines l ON l.basket = o.basket AND l.product_id > o.products[-1]
    WHERE o.baskets >= 5 AND o.baskets * 5000 >= (FROM all_baskets)
)
SELECT DISTINCT products, len(products)::INT AS set_size, baskets, baskets / (FROM all_baskets) AS support
FROM occurrences
WHERE baskets >= 5 AND baskets * 5000 >= (FROM all_baskets)

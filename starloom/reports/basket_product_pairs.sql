WITH lines AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_lines)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.baskets AS a_baskets, b.baskets AS b_baskets, count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT basket) FROM lines) / (a.baskets * b.baskets) AS lift
FROM lines a
JOIN lines b ON b.basket = a.basket AND b.product_id > a.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3

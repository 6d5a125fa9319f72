WITH centred AS (
    SELECT category, product_id, ln(price) - avg(ln(price)) OVER per_product AS x,
           ln(quantity) - avg(ln(quantity)) OVER per_product AS y
    FROM product_facts WHERE quantity >= 1 AND isfinite(price) AND price > 0
    WINDOW per_product AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT price) OVER per_product > 1
)
SELECT category, count(DISTINCT product_id) AS product_count, count(*) AS order_count,
       sum(x * y) / sum(x * x) AS elasticity
FROM centred
GROUP BY category

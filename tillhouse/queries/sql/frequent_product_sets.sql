WITH RECURSIVE subsets AS (
    SELECT basket, [product_id] AS product_ids FROM basket_items
    UNION ALL
    SELECT s.basket, list_append(product_ids, product_id) AS grown
    FROM subsets s JOIN basket_items i ON i.basket = s.basket AND product_id > product_ids[-1]
    WHERE len(product_ids) < 5
    QUALIFY count(*) OVER (PARTITION BY grown) >= 5
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / (SELECT count(DISTINCT basket) FROM basket_items) AS support
FROM subsets
WHERE len(product_ids) >= 2
GROUP BY product_ids

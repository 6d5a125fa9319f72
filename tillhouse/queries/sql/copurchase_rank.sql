WITH RECURSIVE links AS (
    SELECT a.product_id, b.product_id AS neighbour,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM basket_items a JOIN basket_items b ON a.basket = b.basket AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
nodes AS (SELECT product_id, count(*) AS neighbour_count, count(*) OVER () AS n FROM links GROUP BY product_id),
scores AS (
    SELECT 0 AS iteration, n, product_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, n, neighbour, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links USING (product_id) WHERE iteration < 10
    GROUP BY iteration, n, neighbour
)
SELECT product_id, neighbour_count, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 10

WITH RECURSIVE names AS (
    SELECT product_id, product_name FROM dim_products UNION SELECT product_id, product_name FROM loadable_products
),
reached AS (
    SELECT product_id, product_id AS origin FROM names
    UNION
    SELECT b.product_id, origin
    FROM reached r JOIN names a ON a.product_id = r.product_id JOIN names b ON b.product_name = a.product_name
    WHERE origin < b.product_id
),
members AS (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY product_id),
families AS (
    SELECT family_id, count(DISTINCT product_id) AS family_size, count(DISTINCT product_name) AS name_count
    FROM members JOIN names USING (product_id) GROUP BY family_id
)
SELECT product_id, family_id, family_size, name_count FROM members JOIN families USING (family_id)

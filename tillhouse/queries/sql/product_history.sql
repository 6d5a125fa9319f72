WITH versions AS (
    SELECT * FROM (SELECT * FROM daily_catalogs UNION ALL BY NAME SELECT * FROM dim_products)
    QUALIFY (product_name, category, price) IS DISTINCT FROM
        lag((product_name, category, price)) OVER (PARTITION BY product_id ORDER BY batch_date NULLS FIRST)
)
SELECT product_id, (row_number() OVER in_order)::INTEGER AS version_no, product_name, category, price,
       batch_date AS valid_from, lead(batch_date) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY product_id ORDER BY batch_date NULLS FIRST)

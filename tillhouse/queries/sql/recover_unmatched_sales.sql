WITH listings AS (
    SELECT product_id, batch_date AS catalog_date, product_name, category FROM daily_catalogs
    UNION ALL SELECT product_id, NULL, product_name, category FROM dim_products
)
SELECT transaction_id, batch_date, product_id, price * quantity AS amount,
       CASE WHEN product_name IS NULL THEN 'unresolved' WHEN catalog_date IS NULL THEN 'stored'
            WHEN catalog_date < batch_date THEN 'earlier_catalog' ELSE 'later_catalog' END AS resolution,
       catalog_date, product_name, category
FROM (SELECT * FROM winning_transactions ANTI JOIN daily_catalogs USING (batch_date, product_id))
LEFT JOIN listings USING (product_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY coalesce(sign(catalog_date - batch_date), 0), abs(catalog_date - batch_date)
) = 1

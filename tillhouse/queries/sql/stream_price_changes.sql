SELECT *, if(new_price > old_price, 'up', 'down') AS direction
FROM (
    SELECT product_id, batch_date,
           coalesce(lag(c.price) OVER (PARTITION BY product_id ORDER BY batch_date), d.price) AS old_price,
           c.price AS new_price
    FROM daily_catalogs c LEFT JOIN dim_products d USING (product_id)
)
WHERE old_price <> new_price

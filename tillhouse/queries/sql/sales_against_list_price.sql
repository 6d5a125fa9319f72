SELECT transaction_id, t.product_id, sold_at, t.price, coalesce(c.price, d.price) AS list_price,
       c.batch_date AS price_date,
       CASE WHEN list_price IS NULL THEN 'unknown' WHEN t.price < list_price THEN 'below'
            WHEN t.price = list_price THEN 'equal' ELSE 'above' END AS comparison
FROM winning_transactions t
ASOF LEFT JOIN daily_catalogs c ON t.product_id = c.product_id AND sold_at::DATE >= c.batch_date
LEFT JOIN dim_products d ON d.product_id = t.product_id

SELECT *, if(price > median_price, 'high', 'low') AS direction
FROM (
    SELECT transaction_id, product_id, price, median(price) OVER per_product AS median_price,
           count(*) OVER per_product AS priced_orders
    FROM fact_sales WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0
    WINDOW per_product AS (PARTITION BY product_id)
)
WHERE priced_orders >= 5 AND (price > 4 * median_price OR price < median_price / 4)

SELECT column_name, key_value, count(*) AS fact_rows, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM (
    SELECT 'customer_id' AS column_name, customer_id AS key_value, sold_at
    FROM fact_sales ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'product_id', product_id, sold_at FROM fact_sales ANTI JOIN dim_products USING (product_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL

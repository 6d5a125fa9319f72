SELECT *, ((SELECT max(sale_date) FROM facts) - last_sale_date)::INTEGER AS idle_days
FROM (
    SELECT 'dim_customers' AS table_name, customer_id AS key_value, max(sale_date) AS last_sale_date
    FROM dim_customers LEFT JOIN facts USING (customer_id) GROUP BY ALL
    UNION ALL
    SELECT 'dim_products', product_id, max(sale_date)
    FROM dim_products LEFT JOIN facts USING (product_id) GROUP BY ALL
)
WHERE last_sale_date IS NULL OR last_sale_date + 90 < (SELECT max(sale_date) FROM facts)

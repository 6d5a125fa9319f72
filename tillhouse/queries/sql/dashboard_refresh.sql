WITH sales AS (SELECT * FROM facts WHERE sold_at BETWEEN TIMESTAMP '2024-10-01' AND TIMESTAMP '2024-12-31')
(
    SELECT 'top_products' AS report, product_name AS item, sum(quantity)::DOUBLE AS measure
    FROM sales JOIN dim_products USING (product_id) GROUP BY item ORDER BY measure DESC NULLS LAST, item LIMIT 10
)
UNION ALL
SELECT 'avg_order_value', customer_id, avg(amount) FROM sales JOIN dim_customers USING (customer_id) GROUP BY 2
UNION ALL
SELECT 'revenue_by_category', category, sum(amount) FROM sales JOIN dim_products USING (product_id) GROUP BY 2
UNION ALL
SELECT 'daily_sales_quantity', sale_date::VARCHAR, sum(quantity) FROM sales GROUP BY 2

WITH sales AS (
    SELECT s.*, s.price * quantity AS amount, product_name, category
    FROM winning_sales s JOIN winning_products USING (product_id)
)
(
    SELECT 'top_products' AS report, product_name AS item, sum(quantity)::DOUBLE AS measure
    FROM sales GROUP BY item ORDER BY measure DESC, item LIMIT 10
)
UNION ALL SELECT 'avg_order_value', customer_id, avg(amount) FROM sales GROUP BY 2
UNION ALL SELECT 'revenue_by_category', category, sum(amount) FROM sales GROUP BY 2
UNION ALL SELECT 'daily_sales_quantity', strftime(sold_at, '%Y-%m-%d'), sum(quantity) FROM sales GROUP BY 2

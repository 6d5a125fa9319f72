WITH sales AS (SELECT * FROM facts WHERE sold_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-03-31'),
sections(section, title, header) AS (
    VALUES (1, 'top_products', 'product_name,total_sold'),
           (2, 'avg_order_value', 'customer_id,avg_order_value'),
           (3, 'revenue_by_category', 'category,total_revenue'),
           (4, 'daily_sales_quantity', 'date,total_quantity')
),
figures AS (
    (
        SELECT 1 AS section, product_name AS item, sum(quantity)::DOUBLE AS measure
        FROM sales JOIN dim_products USING (product_id)
        GROUP BY item ORDER BY measure DESC NULLS LAST, item LIMIT 10
    )
    UNION ALL SELECT 2, customer_id, avg(amount) FROM sales JOIN dim_customers USING (customer_id) GROUP BY 2
    UNION ALL SELECT 3, category, sum(amount) FROM sales JOIN dim_products USING (product_id) GROUP BY 2
    UNION ALL SELECT 4, sale_date::VARCHAR, sum(quantity) FROM sales GROUP BY 2
),
records AS (
    SELECT section, 3 AS part, 'data' AS kind, item, measure FROM figures
    UNION ALL SELECT section, unnest([-1, 0]), 'blank', NULL, NULL FROM sections WHERE section > 1
    UNION ALL SELECT section, 1, 'title', title, NULL FROM sections
    UNION ALL SELECT section, 2, 'header', header, NULL FROM sections
)
SELECT row_number() OVER (
           ORDER BY section, part, if(section = 1, measure, 0) DESC NULLS LAST, item
       ) AS record_index,
       kind, item, measure
FROM records

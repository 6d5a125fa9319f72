SELECT category, sale_date, count(*) AS order_count, count(DISTINCT customer_id) AS buyer_count,
       sum(amount) AS total_revenue, avg(amount) AS avg_order_value
FROM product_facts SEMI JOIN dim_customers USING (customer_id)
WHERE sold_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-04-01'
GROUP BY ALL

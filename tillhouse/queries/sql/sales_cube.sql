SELECT CASE grouping(sale_month, category)
           WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'category' ELSE 'total'
       END AS level_name,
       sale_month, category, count(*) AS order_count, count(DISTINCT customer_id) AS buyer_count,
       sum(quantity)::BIGINT AS total_quantity, sum(amount) AS total_revenue, avg(amount) AS avg_order_value
FROM product_facts
GROUP BY CUBE (sale_month, category)
HAVING count(*) > 0

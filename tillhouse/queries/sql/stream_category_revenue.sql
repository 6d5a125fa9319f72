SELECT date_trunc('hour', sold_at) AS hour_start, category, count(*) AS order_count, sum(amount) AS total_revenue
FROM product_facts
GROUP BY ALL

SELECT product_id, product_name, category,
       sum(quantity)::BIGINT AS total_sold, sum(amount) AS total_revenue, max(sold_at) AS last_sold_at
FROM product_facts
GROUP BY ALL

SELECT category, sum(amount) AS total_revenue,
       sum(amount) / nullif(sum(sum(amount)) OVER (), 0) AS revenue_share
FROM product_facts
GROUP BY category

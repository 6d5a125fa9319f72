SELECT category, sum(amount) AS total_revenue FROM product_facts GROUP BY category

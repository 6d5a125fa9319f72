SELECT (row_number() OVER (ORDER BY sum(quantity) DESC NULLS LAST, product_name))::INTEGER AS sales_rank,
       product_name, sum(quantity)::BIGINT AS total_sold
FROM product_facts
GROUP BY product_name
QUALIFY sales_rank <= 10

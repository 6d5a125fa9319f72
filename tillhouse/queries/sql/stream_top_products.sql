SELECT window_start,
       (row_number() OVER (
           PARTITION BY window_start ORDER BY sum(quantity) DESC, product_name
       ))::INTEGER AS sales_rank,
       product_name, sum(quantity)::BIGINT AS total_sold
FROM (SELECT *, sale_date - unnest(range(7))::INTEGER AS window_start FROM product_facts)
WHERE quantity IS NOT NULL
GROUP BY window_start, product_name
QUALIFY sales_rank <= 10

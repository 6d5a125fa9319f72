WITH ranks AS (
    SELECT sale_month, category,
           (row_number() OVER (
               PARTITION BY sale_month, category ORDER BY sum(quantity) DESC, product_name
           ))::INTEGER AS sales_rank,
           product_name, sum(quantity)::BIGINT AS total_sold
    FROM product_facts WHERE quantity IS NOT NULL
    GROUP BY sale_month, category, product_name
)
SELECT r.*, p.sales_rank AS previous_rank
FROM ranks r LEFT JOIN ranks p
    ON p.sale_month + INTERVAL 1 MONTH = r.sale_month AND p.category = r.category AND p.product_name = r.product_name
WHERE r.sales_rank <= 10

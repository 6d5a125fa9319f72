SELECT sold_at::DATE AS sale_date, product_id, count(*) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(price * quantity), 0) AS total_revenue
FROM merged_facts
WHERE product_id IS NOT NULL
GROUP BY ALL

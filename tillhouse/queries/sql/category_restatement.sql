SELECT d.category AS old_category, coalesce(w.category, d.category) AS new_category,
       count(DISTINCT product_id) AS product_count, count(transaction_id) AS order_count,
       coalesce(sum(amount), 0) AS total_revenue
FROM dim_products d LEFT JOIN winning_products w USING (product_id) LEFT JOIN facts USING (product_id)
GROUP BY ALL

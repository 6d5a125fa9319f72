SELECT * FROM dim_products ANTI JOIN winning_products USING (product_id)
UNION ALL
SELECT w.product_id, w.product_name, w.category, w.price,
       if(d.product_id IS NULL, first_loaded, created_at), if(d.product_id IS NULL, first_loaded, updated_at),
       deleted_at
FROM winning_products w LEFT JOIN dim_products d ON d.product_id = w.product_id

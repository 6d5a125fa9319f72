SELECT transaction_id, customer_id, product_id, quantity, f.price, sold_at, sale_date, amount,
       product_name, category, p.price AS list_price, customer_name
FROM facts f JOIN dim_products p USING (product_id) JOIN dim_customers USING (customer_id)

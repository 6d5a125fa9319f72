SELECT * FROM clean_products

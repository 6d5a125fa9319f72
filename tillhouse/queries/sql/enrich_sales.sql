SELECT * FROM clean_sales

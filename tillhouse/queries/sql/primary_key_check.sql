SELECT 'raw_products' AS source_table, batch_date, product_id AS key_value,
       count(DISTINCT (product_name, category, price)) AS version_count, max(record_no) AS last_record_no
FROM clean_product_rows GROUP BY ALL HAVING version_count > 1
UNION ALL
SELECT 'raw_transactions', batch_date, transaction_id,
       count(DISTINCT (customer_id, product_id, quantity, price, sold_at)) AS version_count, max(record_no)
FROM clean_transaction_rows GROUP BY ALL HAVING version_count > 1

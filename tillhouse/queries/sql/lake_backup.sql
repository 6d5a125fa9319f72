SELECT table_name, batch_date AS snapshot_date,
       table_name || '/' || strftime(batch_date, '%m-%d-%y') || '-' || table_name || '.csv' AS snapshot_label,
       transaction_id, customer_id, product_id, quantity, price, sold_at, product_name, category
FROM (
    SELECT 'products' AS table_name, * FROM clean_products
    UNION ALL BY NAME SELECT 'transactions' AS table_name, * FROM clean_transactions
    UNION ALL BY NAME SELECT 'sales' AS table_name, * FROM clean_sales
)

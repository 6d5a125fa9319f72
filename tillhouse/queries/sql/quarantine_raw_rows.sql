SELECT source_table, record_no, batch_date, raw_id, coalesce(reason, 'repeat') AS reason
FROM (
    SELECT 'raw_products' AS source_table, record_no, batch_date, product_id AS raw_id, reason,
           row_number() OVER (
               PARTITION BY reason, batch_date, product_id, product_name, category, price ORDER BY record_no
           ) AS occurrence
    FROM judged_products
    UNION ALL
    SELECT 'raw_transactions', record_no, batch_date, transaction_id, reason,
           row_number() OVER (
               PARTITION BY reason, batch_date, transaction_id, customer_id, product_id, quantity, price, sold_at
               ORDER BY record_no
           )
    FROM judged_transactions
) judged
WHERE judged.reason IS NOT NULL OR occurrence > 1

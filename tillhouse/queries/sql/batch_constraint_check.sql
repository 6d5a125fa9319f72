WITH verdicts AS (
    SELECT 'raw_products' AS source_table, batch_date, product_id AS id,
           unnest(['product_id', 'product_name', 'category']) AS column_name, 'max_length' AS rule_name,
           unnest([length(product_id) > 50, length(product_name) > 255, length(category) > 255]) AS broken
    FROM (SELECT DISTINCT batch_date FROM raw_products) LEFT JOIN clean_products USING (batch_date)
    UNION ALL
    SELECT 'raw_transactions', batch_date, transaction_id,
           unnest(['transaction_id', 'customer_id', 'product_id', 'quantity', 'sold_at']),
           unnest(['max_length', 'max_length', 'max_length', 'int_range', 'not_null']),
           unnest([
               length(transaction_id) > 50, length(customer_id) > 50, length(product_id) > 50,
               quantity NOT BETWEEN -2147483648 AND 2147483647, sold_at IS NULL
           ])
    FROM (SELECT DISTINCT batch_date FROM raw_transactions) LEFT JOIN clean_transactions USING (batch_date)
)
SELECT source_table, batch_date, column_name, rule_name,
       count(id) AS checked_rows, count(id) FILTER (broken) AS violations, violations = 0 AS passed
FROM verdicts
GROUP BY source_table, batch_date, column_name, rule_name

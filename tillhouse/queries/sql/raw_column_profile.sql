WITH cells AS (
    SELECT 'raw_products' AS source_table, batch_date, column_name,
           if(text IN (SELECT token FROM missing_tokens), NULL, text) AS value
    FROM raw_products UNPIVOT INCLUDE NULLS (text FOR column_name IN (product_id, product_name, category, price))
    UNION ALL
    SELECT 'raw_transactions', batch_date, column_name, text
    FROM raw_transactions UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (transaction_id, customer_id, product_id, quantity, price, sold_at)
    )
)
SELECT source_table, batch_date, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value, nullif(max(frequency), 0) AS top_count
FROM (
    SELECT *, count(value) OVER (PARTITION BY source_table, batch_date, column_name, value) AS frequency FROM cells
)
GROUP BY source_table, batch_date, column_name

WITH cells AS (
    SELECT batch_date, column_name, delivered
    FROM raw_transactions UNPIVOT INCLUDE NULLS (
        delivered FOR column_name IN (transaction_id, customer_id, product_id, quantity, price, sold_at)
    )
),
good_values(column_name, delivered) AS (
    SELECT 'quantity', text FROM quantities WHERE value >= 1
    UNION ALL SELECT 'price', text FROM numbers WHERE value >= 0
    UNION ALL SELECT 'sold_at', text FROM times WHERE value IS NOT NULL
),
verdicts AS (
    SELECT batch_date, column_name, 'null_check' AS check_name, delivered IS NULL AS failed FROM cells
    UNION ALL
    SELECT batch_date, column_name, 'value_check', c.delivered IS NOT NULL AND g.delivered IS NULL
    FROM cells c LEFT JOIN good_values g USING (column_name, delivered)
    WHERE column_name IN ('quantity', 'price', 'sold_at')
)
SELECT batch_date, column_name, check_name, count(*) AS checked_rows, count(*) FILTER (failed) AS failed_rows,
       failed_rows / checked_rows AS failed_share, failed_rows = 0 AS passed
FROM verdicts
GROUP BY batch_date, column_name, check_name

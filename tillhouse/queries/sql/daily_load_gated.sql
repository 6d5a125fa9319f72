WITH outcomes AS (
    SELECT batch_date,
           CASE WHEN batch_date NOT IN (SELECT batch_date FROM raw_products)
                  OR batch_date NOT IN (SELECT batch_date FROM raw_transactions) THEN 'missing_input'
                WHEN batch_date IN (
                    SELECT batch_date FROM judged_transactions WHERE quantity IS NULL AND reason <> 'missing_field'
                ) THEN 'bad_quantity'
                WHEN batch_date IN (
                    SELECT batch_date FROM clean_products GROUP BY batch_date, product_id HAVING count(*) > 1
                    UNION SELECT batch_date FROM clean_sales GROUP BY batch_date, transaction_id HAVING count(*) > 1
                ) THEN 'duplicate_key'
                WHEN batch_date IN (SELECT batch_date FROM clean_sales WHERE sold_at IS NULL) THEN 'null_time'
                WHEN batch_date IN (
                    SELECT batch_date FROM judged_products WHERE reason = 'over_limit'
                    UNION SELECT batch_date FROM clean_transactions WHERE length(customer_id) > 50
                    UNION SELECT batch_date FROM clean_sales
                    WHERE length(transaction_id) > 50 OR quantity NOT BETWEEN -2147483648 AND 2147483647
                ) THEN 'over_limit'
                WHEN batch_date IN (SELECT batch_date FROM clean_sales WHERE quantity < 1) THEN 'low_quantity'
                ELSE 'loaded'
           END AS outcome
    FROM (SELECT batch_date FROM raw_products UNION SELECT batch_date FROM raw_transactions)
),
offered AS (
    SELECT 'product' AS kind, product_id AS id, batch_date FROM clean_products
    UNION ALL SELECT 'customer', customer_id, batch_date FROM clean_transactions
    UNION ALL SELECT 'fact', transaction_id, batch_date FROM clean_sales
),
present AS (
    SELECT kind, id, min(batch_date) AS since
    FROM (
        SELECT * FROM offered WHERE batch_date IN (SELECT batch_date FROM outcomes WHERE outcome = 'loaded')
        UNION ALL SELECT 'product', product_id, DATE '-infinity' FROM dim_products
        UNION ALL SELECT 'customer', customer_id, DATE '-infinity' FROM dim_customers
        UNION ALL SELECT 'fact', transaction_id, DATE '-infinity' FROM fact_sales
    )
    GROUP BY kind, id
)
SELECT batch_date, outcome,
       count(*) FILTER (kind = 'product') AS product_rows,
       count(*) FILTER (kind = 'customer') AS customer_rows,
       count(*) FILTER (kind = 'fact') AS fact_rows
FROM outcomes LEFT JOIN present ON since <= batch_date
GROUP BY batch_date, outcome

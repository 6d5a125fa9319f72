WITH states AS (
    SELECT 'dim_products' AS table_name, product_id AS id, batch_date AS since,
           json_array(product_name, category, price::VARCHAR) AS content
    FROM (SELECT * FROM daily_catalogs UNION ALL BY NAME SELECT * FROM dim_products)
    UNION ALL
    SELECT DISTINCT 'dim_customers', customer_id, batch_date, json_array()
    FROM (SELECT * FROM loadable_transactions UNION ALL BY NAME SELECT * FROM dim_customers)
    UNION ALL
    SELECT 'fact_sales', transaction_id, batch_date,
           json_array(customer_id, product_id, quantity, price::VARCHAR, sold_at)
    FROM (SELECT * FROM daily_sales UNION ALL BY NAME SELECT * FROM fact_sales)
),
steps AS (
    SELECT *, lag(content) OVER (PARTITION BY table_name, id ORDER BY since NULLS FIRST) AS earlier FROM states
),
loads AS (
    SELECT batch_date, unnest(['dim_products', 'dim_customers', 'fact_sales']) AS table_name
    FROM (SELECT batch_date FROM raw_products UNION SELECT batch_date FROM raw_transactions)
)
SELECT batch_date, table_name,
       count(id) FILTER (since = batch_date AND earlier IS NULL) AS inserted_rows,
       count(id) FILTER (since = batch_date AND earlier <> content) AS changed_rows,
       count(id) FILTER (since = batch_date AND earlier = content) AS unchanged_rows,
       count(id) FILTER (earlier IS NULL AND (since IS NULL OR since <= batch_date)) AS total_rows
FROM loads LEFT JOIN steps USING (table_name)
GROUP BY batch_date, table_name

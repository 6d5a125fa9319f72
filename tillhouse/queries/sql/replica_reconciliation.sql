WITH expected AS (
    SELECT 'replica_products' AS table_name, product_id AS key_value, * FROM dim_products
    UNION ALL BY NAME SELECT 'replica_customers' AS table_name, customer_id AS key_value, * FROM dim_customers
    UNION ALL BY NAME
    SELECT 'replica_sales' AS table_name, transaction_id AS key_value, * FROM fact_sales WHERE sold_at >= '2025-04-01'
),
copied AS (
    SELECT 'replica_products' AS table_name, product_id AS key_value, * FROM replica_products
    UNION ALL BY NAME SELECT 'replica_customers' AS table_name, customer_id AS key_value, * FROM replica_customers
    UNION ALL BY NAME SELECT 'replica_sales' AS table_name, transaction_id AS key_value, * FROM replica_sales
),
compared AS (
    SELECT table_name, key_value, count(c.row_id) AS replica_rows, count(e.key_value) > 0 AS is_expected,
           list_sort(list_distinct(flatten(list([
               if(c.category IS DISTINCT FROM e.category, 'category', NULL),
               if(c.customer_address IS DISTINCT FROM e.customer_address, 'customer_address', NULL),
               if(c.customer_id IS DISTINCT FROM e.customer_id, 'customer_id', NULL),
               if(c.customer_name IS DISTINCT FROM e.customer_name, 'customer_name', NULL),
               if(c.price IS DISTINCT FROM e.price, 'price', NULL),
               if(c.product_id IS DISTINCT FROM e.product_id, 'product_id', NULL),
               if(c.product_name IS DISTINCT FROM e.product_name, 'product_name', NULL),
               if(c.quantity IS DISTINCT FROM e.quantity, 'quantity', NULL),
               if(c.sold_at IS DISTINCT FROM e.sold_at, 'sold_at', NULL)
           ])))) AS differing
    FROM expected e FULL JOIN copied c USING (table_name, key_value)
    GROUP BY 1, 2
)
SELECT table_name, key_value,
       CASE WHEN replica_rows = 0 THEN 'missing' WHEN NOT is_expected THEN 'extra'
            WHEN len(differing) > 0 THEN 'different' WHEN replica_rows > 1 THEN 'repeated' END AS finding,
       replica_rows, if(finding = 'different', differing, []) AS differing_columns
FROM compared WHERE finding IS NOT NULL

WITH counted AS (
    SELECT 'dim_products' AS table_name, count(*) AS checked_rows, unnest([
        ('product_id', 'unique', count(product_id) - count(DISTINCT product_id)),
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('product_name', 'not_null', count(*) - count(product_name)),
        ('category', 'not_null', count(*) - count(category)),
        ('price', 'not_null', count(*) - count(price)),
        ('product_id', 'max_length', count(*) FILTER (length(product_id) > 50)),
        ('product_name', 'max_length', count(*) FILTER (length(product_name) > 255)),
        ('category', 'max_length', count(*) FILTER (length(category) > 255))
    ]) AS result
    FROM dim_products
    UNION ALL
    SELECT 'dim_customers', count(*), unnest([
        ('customer_id', 'unique', count(customer_id) - count(DISTINCT customer_id)),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('customer_id', 'max_length', count(*) FILTER (length(customer_id) > 50)),
        ('customer_name', 'max_length', count(*) FILTER (length(customer_name) > 255))
    ])
    FROM dim_customers
    UNION ALL
    SELECT 'fact_sales', count(*), unnest([
        ('transaction_id', 'unique', count(transaction_id) - count(DISTINCT transaction_id)),
        ('transaction_id', 'not_null', count(*) - count(transaction_id)),
        ('sold_at', 'not_null', count(*) - count(sold_at)),
        ('transaction_id', 'max_length', count(*) FILTER (length(transaction_id) > 50)),
        ('customer_id', 'max_length', count(*) FILTER (length(customer_id) > 50)),
        ('product_id', 'max_length', count(*) FILTER (length(product_id) > 50)),
        ('quantity', 'int_range', count(*) FILTER (quantity NOT BETWEEN -2147483648 AND 2147483647))
    ])
    FROM fact_sales
)
SELECT table_name, result[1] AS column_name, result[2] AS rule_name, checked_rows,
       result[3] AS violations, violations = 0 AS passed
FROM counted

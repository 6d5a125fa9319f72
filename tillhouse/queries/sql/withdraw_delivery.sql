WITH versions AS (
    SELECT 'dim_products' AS table_name, product_id AS key_value, *
    FROM (FROM dim_products UNION ALL BY NAME FROM daily_catalogs)
    UNION ALL BY NAME
    SELECT 'dim_customers' AS table_name, customer_id AS key_value, *
    FROM (FROM dim_customers UNION ALL BY NAME SELECT DISTINCT customer_id, batch_date FROM loadable_transactions)
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, transaction_id AS key_value, *
    FROM (FROM fact_sales UNION ALL BY NAME FROM daily_sales)
),
-- Each row after loading all deliveries, and after loading all but the withdrawn one.
states AS (
    SELECT table_name, key_value, withdrawn,
           last(struct_pack(customer_id, product_id, quantity, price, sold_at, product_name, category)
                ORDER BY batch_date NULLS FIRST) AS business,
           first(coalesce(batch_date::TIMESTAMP, created_at) ORDER BY batch_date NULLS FIRST) AS created_at
    FROM versions, (VALUES (false), (true)) AS cases(withdrawn)
    WHERE NOT withdrawn OR batch_date IS DISTINCT FROM DATE '2025-07-03'
    GROUP BY 1, 2, 3
)
SELECT table_name, key_value,
       CASE WHEN b.withdrawn IS NULL THEN 'removed' WHEN a.business IS DISTINCT FROM b.business THEN 'restored'
            WHEN a.created_at IS DISTINCT FROM b.created_at THEN 'redated' END AS change_type,
       unnest(b.business), b.created_at
FROM (FROM states WHERE NOT withdrawn) a LEFT JOIN (FROM states WHERE withdrawn) b USING (table_name, key_value)
WHERE change_type IS NOT NULL

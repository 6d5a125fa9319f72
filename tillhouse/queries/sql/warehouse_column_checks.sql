WITH nulls AS (
    SELECT 'dim_products' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (created_at, updated_at, deleted_at))) AS '\0'
                 FROM dim_products) ON COLUMNS(*)
    )
    UNION ALL SELECT 'dim_customers', 'customer_id', count(*) - count(customer_id) FROM dim_customers
    UNION ALL SELECT 'fact_sales', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (created_at, updated_at, deleted_at))) AS '\0'
                 FROM fact_sales) ON COLUMNS(*)
    )
),
minimums(table_name, column_name, observed, threshold) AS (
    SELECT 'dim_products', 'price', min(price), 0 FROM dim_products
    UNION ALL SELECT 'fact_sales', 'quantity', min(quantity), 1 FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'price', min(price), 0 FROM fact_sales
)
SELECT table_name, name AS column_name, 'null_check' AS check_name, value::DOUBLE AS observed,
       0::DOUBLE AS threshold, value = 0 AS passed
FROM nulls
UNION ALL
SELECT table_name, column_name, 'min', observed, threshold, coalesce(observed >= threshold, true) FROM minimums

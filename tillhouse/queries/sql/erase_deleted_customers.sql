WITH erased AS (SELECT customer_id FROM dim_customers WHERE deleted_at IS NOT NULL),
mentions AS (
    SELECT *, coalesce(customer_id IN (SELECT customer_id FROM erased), false) AS is_erased
    FROM (
        SELECT 'dim_customers' AS table_name, NULL::DATE AS portion_date, customer_id FROM dim_customers
        UNION ALL SELECT 'fact_sales', sale_month, customer_id FROM facts
        UNION ALL SELECT 'transactions', batch_date, customer_id FROM clean_transactions
        UNION ALL SELECT 'sales', batch_date, customer_id FROM clean_sales
    )
)
SELECT table_name, portion_date, count(*) FILTER (is_erased) AS erased_rows, bool_or(is_erased) AS rewritten,
       count(*) FILTER (stays) AS row_count,
       count(*) FILTER (stays AND (is_erased OR customer_id IS NULL)) AS anonymous_rows,
       count(DISTINCT customer_id) FILTER (NOT is_erased) AS customer_count
FROM (SELECT *, NOT (is_erased AND table_name = 'dim_customers') AS stays FROM mentions)
GROUP BY table_name, portion_date

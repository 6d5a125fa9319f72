WITH releases AS (
    SELECT batch_date AS loaded_through FROM raw_products
    UNION SELECT batch_date FROM raw_transactions
    UNION SELECT NULL
),
products AS (
    SELECT loaded_through, product_id, product_name, category
    FROM releases JOIN (SELECT * FROM daily_catalogs UNION ALL BY NAME SELECT * FROM dim_products)
        ON batch_date IS NULL OR batch_date <= loaded_through
    QUALIFY row_number() OVER (PARTITION BY loaded_through, product_id ORDER BY batch_date DESC NULLS LAST) = 1
),
customers AS (
    SELECT DISTINCT loaded_through, customer_id
    FROM releases JOIN (SELECT * FROM loadable_transactions UNION ALL BY NAME SELECT * FROM dim_customers)
        ON batch_date IS NULL OR batch_date <= loaded_through
),
sales AS (
    SELECT loaded_through, customer_id, product_id, quantity, price * quantity AS amount, sold_at
    FROM releases JOIN (SELECT * FROM daily_sales UNION ALL BY NAME SELECT * FROM fact_sales)
        ON batch_date IS NULL OR batch_date <= loaded_through
    QUALIFY row_number() OVER (PARTITION BY loaded_through, transaction_id ORDER BY batch_date DESC NULLS LAST) = 1
),
named AS (
    SELECT s.*, product_name, category
    FROM sales s JOIN products p
        ON s.product_id = p.product_id AND s.loaded_through IS NOT DISTINCT FROM p.loaded_through
)
SELECT loaded_through, 'top_products' AS report, product_name AS item, sum(quantity)::DOUBLE AS measure
FROM named GROUP BY 1, 3
QUALIFY row_number() OVER (PARTITION BY loaded_through ORDER BY measure DESC NULLS LAST, item) <= 10
UNION ALL
SELECT s.loaded_through, 'avg_order_value', s.customer_id, avg(amount)
FROM sales s JOIN customers c
    ON s.customer_id = c.customer_id AND s.loaded_through IS NOT DISTINCT FROM c.loaded_through
GROUP BY 1, 3
UNION ALL
SELECT loaded_through, 'revenue_by_category', category, sum(amount) FROM named GROUP BY 1, 3
UNION ALL
SELECT loaded_through, 'daily_sales_quantity', strftime(sold_at, '%Y-%m-%d'), sum(quantity)
FROM sales GROUP BY 1, 3

-- The true counts that are estimated.
SELECT category, period_name, count(*) AS order_count, count(DISTINCT customer_id) AS buyers
FROM (
    SELECT *, unnest([strftime(sold_at, '%Y-%m'), strftime(sold_at, '%Y'), 'all']) AS period_name FROM product_facts
)
WHERE customer_id IS NOT NULL
GROUP BY ALL

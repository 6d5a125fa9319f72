-- The values whose percentiles are estimated.
SELECT period_name, list(mean ORDER BY mean) AS sorted_means
FROM (
    SELECT period_name, avg(amount) AS mean
    FROM (SELECT *, unnest([strftime(sold_at, '%Y-%m'), 'all']) AS period_name FROM customer_facts)
    WHERE amount IS NOT NULL
    GROUP BY period_name, customer_id
)
GROUP BY period_name

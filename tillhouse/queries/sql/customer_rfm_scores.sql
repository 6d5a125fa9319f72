WITH activity AS (
    SELECT customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INTEGER AS recency_days,
           count(*) AS order_count, sum(amount) AS total_spend, count(*) OVER () AS n
    FROM customer_facts WHERE amount IS NOT NULL
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY round(total_spend, 4)) - 1) // n)::INTEGER AS spend_score
FROM activity

WITH members AS (
    SELECT customer_id, min(sale_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(sale_month)) AS cohort_size
    FROM customer_facts GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(amount), 0) AS total_revenue
FROM facts JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size

SELECT * FROM dim_customers
UNION ALL
SELECT customer_id, NULL, NULL, min(batch_date)::TIMESTAMP, min(batch_date)::TIMESTAMP, NULL
FROM loadable_transactions ANTI JOIN dim_customers USING (customer_id)
GROUP BY customer_id

SELECT customer_id, avg(amount) AS avg_order_value FROM customer_facts GROUP BY customer_id

SELECT customer_id, count(*) AS order_count, avg(amount) AS avg_order_value, max(sold_at) AS last_sold_at,
       last(transaction_id ORDER BY sold_at, transaction_id) AS last_transaction_id
FROM customer_facts
GROUP BY customer_id

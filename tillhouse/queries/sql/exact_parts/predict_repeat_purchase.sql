-- Everything but the probability.
SELECT customer_id, count(*) FILTER (sale_date < DATE '2025-04-01') AS past_orders,
       bool_or(sale_date - DATE '2025-04-01' BETWEEN 0 AND 90) AS bought_again
FROM customer_facts
GROUP BY customer_id
HAVING past_orders > 0

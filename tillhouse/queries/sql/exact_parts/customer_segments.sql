-- Everything but the segment.
SELECT customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INTEGER AS recency_days,
       count(*) AS order_count, sum(amount) AS total_spend
FROM customer_facts
WHERE quantity >= 1 AND isfinite(price) AND price >= 0
GROUP BY customer_id

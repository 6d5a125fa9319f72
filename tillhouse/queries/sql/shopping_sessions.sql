WITH starts AS (
    SELECT customer_id, sold_at AS session_start FROM facts WHERE customer_id IS NOT NULL
    QUALIFY coalesce(
        sold_at > lag(sold_at) OVER (PARTITION BY customer_id ORDER BY sold_at) + INTERVAL 30 MINUTE, true
    )
)
SELECT f.customer_id, session_start, max(sold_at) AS session_end, count(*) AS order_count,
       count(DISTINCT product_id) AS product_count, coalesce(sum(amount), 0) AS total_revenue
FROM facts f ASOF JOIN starts s ON f.customer_id = s.customer_id AND sold_at >= session_start
GROUP BY ALL

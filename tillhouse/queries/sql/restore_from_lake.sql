SELECT s.transaction_id, s.customer_id, s.product_id, s.quantity, s.price, s.sold_at, batch_date AS snapshot_date,
       CASE WHEN f.transaction_id IS NULL THEN 'absent'
            WHEN (s.customer_id, s.product_id, s.quantity, s.price, s.sold_at)
                IS DISTINCT FROM (f.customer_id, f.product_id, f.quantity, f.price, f.sold_at) THEN 'different'
            ELSE 'same'
       END AS stored_state
FROM daily_sales s LEFT JOIN fact_sales f ON f.transaction_id = s.transaction_id
WHERE batch_date <= DATE '2025-07-07'
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY s.transaction_id)

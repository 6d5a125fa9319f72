SELECT file_id, transaction_id, customer_id, product_id,
       q.value AS quantity, p.value AS price, t.value AS sold_at
FROM payload_records r
JOIN quantities q ON q.text = r.quantity
JOIN numbers p ON p.text = r.price
LEFT JOIN times t ON t.text = r.sold_at
WHERE transaction_id || customer_id || product_id || r.sold_at IS NOT NULL
  AND q.value IS NOT NULL AND p.value >= 0

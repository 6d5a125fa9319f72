SELECT file_id, transaction_id, customer_id, product_id, q.value AS quantity, p.value AS price, sold_at
FROM payload_records r LEFT JOIN numbers q ON q.text = r.quantity LEFT JOIN numbers p ON p.text = r.price

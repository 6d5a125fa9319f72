SELECT DISTINCT t.record_no AS transaction_record_no, p.record_no AS catalog_record_no, batch_date,
       transaction_id, customer_id, product_id, quantity, t.price, sold_at, product_name, category
FROM loadable_transactions t JOIN loadable_products p USING (batch_date, product_id)

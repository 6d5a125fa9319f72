WITH versions AS (
    SELECT batch_date, transaction_id, struct_pack(customer_id, product_id, quantity, price, sold_at) AS newer,
           lag(newer) OVER (PARTITION BY transaction_id ORDER BY batch_date NULLS FIRST) AS older
    FROM (SELECT * FROM daily_sales UNION ALL BY NAME SELECT * FROM fact_sales)
)
SELECT batch_date, transaction_id,
       concat_ws(',',
           if(newer.customer_id IS DISTINCT FROM older.customer_id, 'customer_id', NULL),
           if(newer.product_id IS DISTINCT FROM older.product_id, 'product_id', NULL),
           if(newer.quantity IS DISTINCT FROM older.quantity, 'quantity', NULL),
           if(newer.price IS DISTINCT FROM older.price, 'price', NULL),
           if(newer.sold_at IS DISTINCT FROM older.sold_at, 'sold_at', NULL)
       ) AS changed_columns,
       older.sold_at::DATE AS old_sale_date, newer.sold_at::DATE AS new_sale_date,
       older.price * older.quantity AS old_amount, newer.price * newer.quantity AS new_amount
FROM versions
WHERE older IS NOT NULL AND changed_columns <> ''

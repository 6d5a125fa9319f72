SELECT sold_at::DATE AS sale_date, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity
FROM winning_transactions
GROUP BY ALL

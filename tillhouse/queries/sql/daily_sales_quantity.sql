SELECT (row_number() OVER (ORDER BY sale_date))::INTEGER AS day_index, sale_date,
       sum(quantity)::BIGINT AS total_quantity
FROM facts
GROUP BY sale_date

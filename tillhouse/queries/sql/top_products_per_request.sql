SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id ORDER BY sum(quantity) DESC NULLS LAST, product_name
       ))::INTEGER AS sales_rank,
       product_name, sum(quantity)::BIGINT AS total_sold
FROM date_ranges JOIN product_facts
    ON range_kind = 'all' OR sold_at BETWEEN start_day::TIMESTAMP AND end_day::TIMESTAMP
GROUP BY request_id, product_name
QUALIFY sales_rank <= 10

WITH totals AS (
    SELECT request_id,
           count(sold_at) FILTER (covered) AS order_count,
           coalesce(sum(quantity) FILTER (covered), 0)::BIGINT AS total_quantity,
           coalesce(sum(amount) FILTER (covered), 0) AS total_revenue,
           count(sold_at) AS orders_with_end_day
    FROM (
        SELECT *, range_kind = 'all' OR sold_at <= end_day::TIMESTAMP AS covered
        FROM date_ranges LEFT JOIN facts ON range_kind = 'all' OR sale_date BETWEEN start_day AND end_day
        WHERE range_kind <> 'invalid'
    )
    GROUP BY request_id
)
SELECT * FROM date_ranges LEFT JOIN totals USING (request_id)

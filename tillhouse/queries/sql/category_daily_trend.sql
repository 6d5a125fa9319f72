WITH calendar AS (
    SELECT category, unnest((
        SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM product_facts
    ))::DATE AS sale_date
    FROM (SELECT DISTINCT category FROM product_facts)
),
series AS (
    SELECT category, sale_date, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM calendar LEFT JOIN product_facts USING (category, sale_date) GROUP BY ALL
)
SELECT *, avg(total_quantity) OVER (by_day ROWS 6 PRECEDING) AS mean_7_days,
       (sum(total_quantity) OVER by_day)::BIGINT AS running_quantity,
       lag(total_quantity, 364) OVER by_day AS last_year_quantity
FROM series
WINDOW by_day AS (PARTITION BY category ORDER BY sale_date)

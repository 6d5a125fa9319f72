-- Everything but the forecast.
WITH daily AS (SELECT category, sale_date, sum(quantity) AS units FROM product_facts WHERE quantity > 0 GROUP BY ALL),
days AS (
    SELECT category, DATE '2025-06-03' + unnest(range(28))::INTEGER AS sale_date,
           sum(if(daily.sale_date >= DATE '2025-06-03' - 28, units, 0)) / 28 AS baseline_units
    FROM daily WHERE daily.sale_date < DATE '2025-06-03' GROUP BY category
)
SELECT category, sale_date, coalesce(units, 0)::BIGINT AS actual_units, baseline_units
FROM days LEFT JOIN daily USING (category, sale_date)

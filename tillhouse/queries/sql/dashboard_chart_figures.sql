WITH covered AS (
    SELECT request_id, customer_id, product_id, amount
    FROM date_ranges JOIN facts ON range_kind = 'all' OR sold_at BETWEEN start_day::TIMESTAMP AND end_day::TIMESTAMP
    WHERE amount IS NOT NULL
),
pies AS (
    SELECT request_id, category AS item, fsum(amount) AS total_revenue,
           fsum(amount) / nullif(fsum(fsum(amount)) OVER (PARTITION BY request_id), 0) AS revenue_share
    FROM covered JOIN dim_products USING (product_id) GROUP BY request_id, category
),
means AS (
    SELECT request_id, customer_id, favg(amount) AS value
    FROM covered SEMI JOIN dim_customers USING (customer_id) GROUP BY ALL
),
quartiles AS (
    SELECT request_id, n, [
        sorted[floor(place)::BIGINT + 1]
            + (place - floor(place)) * (sorted[ceil(place)::BIGINT + 1] - sorted[floor(place)::BIGINT + 1])
        FOR place IN [least(greatest(p * n - 0.5, 0), n - 1) FOR p IN [0.25, 0.5, 0.75]]
    ] AS q
    FROM (SELECT request_id, count(*) AS n, list(value ORDER BY value) AS sorted FROM means GROUP BY request_id)
),
placed AS (
    SELECT *, value BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM means JOIN quartiles USING (request_id)
)
SELECT request_id, unnest(['total_revenue', 'revenue_share']) AS figure, item,
       unnest([total_revenue, revenue_share]) AS measure
FROM pies
UNION ALL
SELECT request_id, unnest(['customer_count', 'q1', 'median_value', 'q3', 'lower_whisker', 'upper_whisker']), NULL,
       unnest([n, q[1], q[2], q[3], min(value) FILTER (inside), max(value) FILTER (inside)])
FROM placed GROUP BY request_id, n, q
UNION ALL
SELECT request_id, 'outlier', customer_id, value FROM placed WHERE NOT inside

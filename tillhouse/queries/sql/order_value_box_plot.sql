WITH means AS (SELECT avg(amount) AS value FROM customer_facts WHERE amount IS NOT NULL GROUP BY customer_id),
quartiles AS (
    SELECT customer_count, sorted, [
        sorted[floor(place)::BIGINT + 1]
            + (place - floor(place)) * (sorted[ceil(place)::BIGINT + 1] - sorted[floor(place)::BIGINT + 1])
        FOR place IN [least(greatest(p * customer_count - 0.5, 0), customer_count - 1) FOR p IN [0.25, 0.5, 0.75]]
    ] AS q
    FROM (SELECT count(*) AS customer_count, coalesce(list(value ORDER BY value), []) AS sorted FROM means)
)
SELECT customer_count, q[1] AS q1, q[2] AS median_value, q[3] AS q3,
       list_min([value FOR value IN sorted IF value >= low_fence]) AS lower_whisker,
       list_max([value FOR value IN sorted IF value <= high_fence]) AS upper_whisker,
       len([value FOR value IN sorted IF value < low_fence]) AS low_outliers,
       len([value FOR value IN sorted IF value > high_fence]) AS high_outliers
FROM (SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS low_fence, q[3] + 1.5 * (q[3] - q[1]) AS high_fence FROM quartiles)

WITH earners AS (
    SELECT product_id, round(sum(amount), 4) AS total_revenue FROM product_facts
    GROUP BY product_id HAVING total_revenue > 0
),
shares AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           sum(total_revenue) OVER best_first / sum(total_revenue) OVER () AS cumulative_share
    FROM earners
    WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
)
SELECT * EXCLUDE (share_before),
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, lag(cumulative_share, 1, 0) OVER (ORDER BY revenue_rank) AS share_before FROM shares)

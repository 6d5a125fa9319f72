WITH arrivals AS (
    SELECT *, batch_date - sold_at::DATE AS lag
    FROM loadable_transactions ANTI JOIN fact_sales USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date, record_no) = 1
)
SELECT batch_date,
       CASE WHEN lag < 0 THEN 'future' WHEN lag <= 1 THEN 'on_time' WHEN lag <= 7 THEN 'within_week'
            WHEN lag <= 30 THEN 'within_month' ELSE 'older' END AS lateness,
       count(*) AS order_count, count(DISTINCT sold_at::DATE) AS days_affected,
       max(lag)::INTEGER AS max_lag_days, sum(price * quantity) AS total_revenue
FROM arrivals
GROUP BY ALL

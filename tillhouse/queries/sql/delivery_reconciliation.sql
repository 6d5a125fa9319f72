WITH fates AS (
    SELECT batch_date, price * quantity AS amount,
           CASE WHEN reason = 'missing_field' THEN 'incomplete'
                WHEN reason IS NOT NULL THEN 'invalid'
                WHEN row_number() OVER (
                    PARTITION BY reason, batch_date, transaction_id, customer_id, product_id, quantity, price, sold_at
                ) > 1 THEN 'repeated'
                WHEN listed THEN 'sale'
                ELSE 'unmatched'
           END AS fate
    FROM judged_transactions
    LEFT JOIN (SELECT batch_date, product_id, true AS listed FROM daily_catalogs) USING (batch_date, product_id)
)
SELECT batch_date, count(*) AS raw_rows,
       count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
       count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'repeated') AS repeated_rows,
       count(*) FILTER (fate = 'unmatched') AS unmatched_rows,
       count(*) FILTER (fate = 'sale') AS sale_rows,
       coalesce(sum(amount) FILTER (fate = 'unmatched'), 0) AS unmatched_revenue,
       coalesce(sum(amount) FILTER (fate = 'sale'), 0) AS sale_revenue
FROM fates
GROUP BY batch_date

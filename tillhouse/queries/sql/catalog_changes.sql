WITH steps AS (
    SELECT batch_date, lead(batch_date) OVER (ORDER BY batch_date) AS next_date
    FROM (SELECT DISTINCT batch_date FROM raw_products)
),
older AS (
    SELECT next_date AS batch_date, product_id, product_name AS old_name, category AS old_category,
           price AS old_price
    FROM daily_catalogs JOIN steps USING (batch_date)
),
newer AS (
    SELECT batch_date, product_id, product_name AS new_name, category AS new_category, price AS new_price
    FROM daily_catalogs
)
SELECT batch_date, product_id,
       CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       old_name, new_name, old_category, new_category, old_price, new_price
FROM older FULL JOIN newer USING (batch_date, product_id)
WHERE batch_date > (SELECT min(batch_date) FROM raw_products)
  AND (old_name, old_category, old_price) IS DISTINCT FROM (new_name, new_category, new_price)

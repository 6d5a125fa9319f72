SELECT sale_month, product_id, (sum(sum(quantity)) OVER (PARTITION BY sale_month))::BIGINT AS month_units,
       sum(quantity)::BIGINT AS units_estimate
FROM facts
WHERE product_id IS NOT NULL AND quantity >= 1
GROUP BY sale_month, product_id
QUALIFY units_estimate * 100 >= month_units

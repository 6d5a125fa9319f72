WITH moves AS (
    SELECT b.sale_month AS old_month, date_trunc('month', a.sold_at)::DATE AS new_month, a.quantity,
           (a.customer_id, a.product_id, a.quantity, a.price, a.sold_at)
               IS DISTINCT FROM (b.customer_id, b.product_id, b.quantity, b.price, b.sold_at) AS differs
    FROM merged_facts a LEFT JOIN facts b USING (transaction_id)
)
SELECT sale_month,
       count(*) FILTER (old_month = sale_month) AS rows_before,
       count(*) FILTER (new_month = sale_month) AS rows_after,
       count(*) FILTER (old_month IS NULL) AS inserted_rows,
       count(*) FILTER (old_month <> sale_month) AS moved_in,
       count(*) FILTER (new_month <> sale_month) AS moved_out,
       count(*) FILTER (old_month = new_month AND differs) AS changed_rows,
       bool_or(differs) AS rewritten,
       coalesce(sum(quantity) FILTER (new_month = sale_month), 0)::BIGINT AS total_quantity
FROM (SELECT *, unnest(list_distinct([old_month, new_month])) AS sale_month FROM moves)
GROUP BY sale_month

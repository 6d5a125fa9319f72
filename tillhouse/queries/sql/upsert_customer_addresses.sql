WITH changes AS (
    SELECT *, (min(batch_date) OVER (PARTITION BY customer_id))::TIMESTAMP AS first_loaded
    FROM raw_addresses WHERE length(customer_id) <= 50
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC, record_no DESC) = 1
)
SELECT * FROM dim_customers ANTI JOIN changes USING (customer_id)
UNION ALL
SELECT c.customer_id, customer_name, c.customer_address,
       if(d.customer_id IS NULL, first_loaded, created_at), if(d.customer_id IS NULL, first_loaded, updated_at),
       deleted_at
FROM changes c LEFT JOIN dim_customers d ON d.customer_id = c.customer_id

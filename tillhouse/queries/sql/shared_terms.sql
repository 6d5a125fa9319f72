-- Terms that the statements in this folder build on. A statement only evaluates those that it uses.
WITH
missing_tokens(token) AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ])
),
-- The elements of each log file that is one complete JSON array of objects.
whole_payloads AS (
    SELECT file_id, elements
    FROM (
        SELECT file_id,
               CASE WHEN json_valid(file_text)
                    THEN CASE WHEN json_type(file_text) = 'ARRAY' THEN json_extract(file_text, '$[*]') END
               END AS elements
        FROM transaction_files
    )
    WHERE len([element FOR element IN elements IF json_type(element) IS DISTINCT FROM 'OBJECT']) = 0
),
payload_records AS (
    SELECT file_id, element ->> 'transaction_id' AS transaction_id, element ->> 'customer_id' AS customer_id,
           element ->> 'product_id' AS product_id, element ->> 'quantity' AS quantity,
           element ->> 'price' AS price, element ->> 'timestamp' AS sold_at
    FROM (SELECT file_id, unnest(elements) AS element FROM whole_payloads)
),
-- Every delivered text that is a number, a readable quantity or a readable time, with its value.
numbers AS (
    SELECT text, TRY_CAST(regexp_replace(text, '[\s\v]', '', 'g') AS DOUBLE) AS value
    FROM (
        SELECT price AS text FROM raw_products
        UNION SELECT unnest([price, quantity]) FROM raw_transactions
        UNION SELECT unnest([price, quantity]) FROM payload_records
    )
    WHERE regexp_full_match(text, '[\s\v]*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))[\s\v]*')
),
quantities AS (
    SELECT text,
           CASE WHEN regexp_matches(text, '[.a-zA-Z]') THEN TRY_CAST(trunc(value) AS BIGINT)
                ELSE TRY_CAST(regexp_replace(text, '[\s\v]', '', 'g') AS BIGINT)
           END AS value
    FROM numbers
),
times AS (
    SELECT text, TRY_CAST(text AS TIMESTAMP) AS value
    FROM (
        SELECT sold_at AS text FROM raw_transactions
        UNION SELECT sold_at FROM payload_records
        UNION SELECT unnest([start_date, end_date]) FROM report_requests
    )
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
      AND text[:4] BETWEEN '1678' AND '2261'
),
judged_products AS (
    SELECT record_no, batch_date, product_id, product_name, category, n.value AS price,
           CASE WHEN list_has_any(
                         [coalesce(field, '') FOR field IN [product_id, product_name, category, r.price]],
                         (SELECT list(token) FROM missing_tokens)
                     ) THEN 'missing_field'
                WHEN n.value IS NULL THEN 'bad_price'
                WHEN n.value < 0 THEN 'negative_price'
                WHEN length(product_id) > 50 OR length(product_name) > 255 OR length(category) > 255
                    THEN 'over_limit'
           END AS reason
    FROM raw_products r LEFT JOIN numbers n ON n.text = r.price
),
judged_transactions AS (
    SELECT record_no, batch_date, transaction_id, customer_id, product_id,
           q.value AS quantity, n.value AS price, t.value AS sold_at,
           CASE WHEN transaction_id || customer_id || product_id || r.quantity || r.price || r.sold_at IS NULL
                    THEN 'missing_field'
                WHEN n.value IS NULL THEN 'bad_price'
                WHEN n.value < 0 THEN 'negative_price'
                WHEN q.value IS NULL THEN 'bad_quantity'
                WHEN t.value IS NULL THEN 'bad_time'
                WHEN greatest(length(transaction_id), length(customer_id), length(product_id)) > 50
                    OR q.value NOT BETWEEN -2147483648 AND 2147483647 THEN 'over_limit'
                WHEN q.value < 1 THEN 'low_quantity'
           END AS reason
    FROM raw_transactions r
    LEFT JOIN quantities q ON q.text = r.quantity
    LEFT JOIN numbers n ON n.text = r.price
    LEFT JOIN times t ON t.text = r.sold_at
),
clean_product_rows AS (
    SELECT * EXCLUDE (reason) FROM judged_products WHERE reason IS NULL OR reason = 'over_limit'
),
clean_transaction_rows AS (
    SELECT * EXCLUDE (reason) FROM judged_transactions
    WHERE reason IS NULL OR reason IN ('bad_time', 'over_limit', 'low_quantity')
),
clean_products AS (SELECT DISTINCT * EXCLUDE (record_no) FROM clean_product_rows),
clean_transactions AS (SELECT DISTINCT * EXCLUDE (record_no) FROM clean_transaction_rows),
clean_sales AS (
    SELECT t.*, product_name, category
    FROM clean_transactions t JOIN clean_products USING (batch_date, product_id)
),
loadable_products AS (SELECT * EXCLUDE (reason) FROM judged_products WHERE reason IS NULL),
loadable_transactions AS (
    SELECT * EXCLUDE (reason) REPLACE (TRY_CAST(quantity AS INTEGER) AS quantity)
    FROM judged_transactions WHERE reason IS NULL
),
loadable_sales AS (
    SELECT * FROM loadable_transactions SEMI JOIN loadable_products USING (batch_date, product_id)
),
-- Of the rows that share an id, the latest delivery and then the highest record number wins.
daily_catalogs AS (
    SELECT * FROM loadable_products
    QUALIFY row_number() OVER (PARTITION BY batch_date, product_id ORDER BY record_no DESC) = 1
),
daily_sales AS (
    SELECT * FROM loadable_sales
    QUALIFY row_number() OVER (PARTITION BY batch_date, transaction_id ORDER BY record_no DESC) = 1
),
winning_products AS (
    SELECT *, (min(batch_date) OVER (PARTITION BY product_id))::TIMESTAMP AS first_loaded FROM daily_catalogs
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY product_id)
),
winning_sales AS (
    SELECT *, (min(batch_date) OVER (PARTITION BY transaction_id))::TIMESTAMP AS first_loaded FROM daily_sales
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY transaction_id)
),
winning_transactions AS (
    SELECT * FROM loadable_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date DESC, record_no DESC) = 1
),
merged_facts AS (
    SELECT *, NULL::DATE AS source_batch_date FROM fact_sales ANTI JOIN winning_sales USING (transaction_id)
    UNION ALL
    SELECT w.transaction_id, w.customer_id, w.product_id, w.quantity, w.price, w.sold_at,
           if(f.transaction_id IS NULL, first_loaded, created_at),
           if(f.transaction_id IS NULL, first_loaded, updated_at), deleted_at, batch_date
    FROM winning_sales w LEFT JOIN fact_sales f ON f.transaction_id = w.transaction_id
),
facts AS (
    SELECT *, price * quantity AS amount, sold_at::DATE AS sale_date,
           date_trunc('month', sold_at)::DATE AS sale_month
    FROM fact_sales
),
product_facts AS (SELECT f.*, product_name, category FROM facts f JOIN dim_products USING (product_id)),
customer_facts AS (SELECT * FROM facts SEMI JOIN dim_customers USING (customer_id)),
basket_items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, sold_at) AS basket, product_id
    FROM fact_sales WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity >= 1
),
date_ranges AS (
    SELECT request_id,
           CASE WHEN coalesce(start_date, '') = '' OR coalesce(end_date, '') = '' THEN 'all'
                WHEN s.value IS NULL OR e.value IS NULL THEN 'invalid' ELSE 'range' END AS range_kind,
           if(range_kind = 'range', s.value::DATE, NULL) AS start_day,
           if(range_kind = 'range', e.value::DATE, NULL) AS end_day
    FROM report_requests LEFT JOIN times s ON s.text = start_date LEFT JOIN times e ON e.text = end_date
)

WITH counts AS (
    SELECT file_id, any_value(len(elements)) AS record_count,
           count(transaction_id || customer_id || product_id || quantity || price || sold_at) AS complete_count,
           count(DISTINCT transaction_id) AS distinct_ids
    FROM whole_payloads LEFT JOIN payload_records USING (file_id)
    GROUP BY file_id
)
SELECT file_id,
       CASE WHEN record_count IS NULL THEN 'broken' WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS status,
       record_count, complete_count, distinct_ids,
       nullif(min(file_id) OVER (PARTITION BY file_text), file_id) AS copy_of
FROM transaction_files LEFT JOIN counts USING (file_id)

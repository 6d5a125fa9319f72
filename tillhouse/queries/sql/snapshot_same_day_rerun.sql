WITH lake AS (
    SELECT * FROM clean_transactions WHERE batch_date < (SELECT max(batch_date) FROM raw_transactions)
    UNION
    SELECT * EXCLUDE (record_no) FROM loadable_transactions
    WHERE batch_date = (SELECT max(batch_date) FROM raw_transactions)
)
SELECT batch_date AS snapshot_date,
       strftime(batch_date, 'transactions/%m-%d-%y-transactions.csv') AS snapshot_label,
       count(transaction_id) AS row_count, count(DISTINCT transaction_id) AS distinct_ids,
       max(sold_at) AS last_sold_at
FROM (SELECT DISTINCT batch_date FROM raw_transactions)
LEFT JOIN (SELECT * FROM lake WHERE batch_date > (SELECT min(batch_date) FROM raw_transactions))
    USING (batch_date)
GROUP BY batch_date

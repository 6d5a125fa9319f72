SELECT DISTINCT * EXCLUDE (batch_date) FROM clean_transactions

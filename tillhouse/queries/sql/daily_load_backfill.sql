SELECT * EXCLUDE (source_batch_date) FROM merged_facts

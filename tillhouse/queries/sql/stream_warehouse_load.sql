SELECT * EXCLUDE (created_at, updated_at, deleted_at) FROM merged_facts

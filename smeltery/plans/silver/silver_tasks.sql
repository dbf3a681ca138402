SELECT * EXCLUDE (update_id, changed_at) FROM cleaned_task_records WHERE update_id IS NULL

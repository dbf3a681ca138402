SELECT * EXCLUDE (update_id, changed_at) FROM cleaned_employee_records WHERE update_id IS NULL

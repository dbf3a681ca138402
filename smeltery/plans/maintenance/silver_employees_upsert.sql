SELECT * EXCLUDE (changed_at)
FROM cleaned_employee_records
QUALIFY count(update_id) OVER (PARTITION BY id) = 0
    OR row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1

SELECT id, department_id, position, work_location, hire_date, salary
FROM silver_employees
WHERE is_manager AND employment_type = 'Full-time'

SELECT * EXCLUDE (departments_id)
FROM silver_employees
JOIN prefix_columns ON department_id = departments_id

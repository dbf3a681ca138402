-- The silver employees whose department is in silver.
SELECT * FROM silver_employees WHERE department_id IN (SELECT id FROM silver_departments)

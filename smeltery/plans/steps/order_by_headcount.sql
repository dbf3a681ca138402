SELECT region, department_id, department_name, total_employees
FROM gold_department_analytics
ORDER BY total_employees DESC

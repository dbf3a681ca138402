SELECT id, name, department_id, client_id, budget, status, year_start_date, month_start_date,
    day_start_date
FROM silver_projects
WHERE status = 'In Progress' AND start_date BETWEEN '2024-11-15' AND '2025-03-14'

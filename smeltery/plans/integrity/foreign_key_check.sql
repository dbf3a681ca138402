WITH children (child_table, child_column, parent_table, id) AS (
    SELECT 'employees', 'department_id', 'departments', department_id FROM silver_employees
    UNION ALL SELECT 'tasks', 'assigned_to', 'employees', assigned_to FROM silver_tasks
    UNION ALL SELECT 'tasks', 'project_id', 'projects', project_id FROM silver_tasks
    UNION ALL SELECT 'salary_history', 'employee_id', 'employees', employee_id
    FROM silver_salary_history
    UNION ALL SELECT 'projects', 'department_id', 'departments', department_id FROM silver_projects
    UNION ALL SELECT 'projects', 'client_id', 'client_accounts', client_id FROM silver_projects
), parents AS (
    SELECT table_name AS parent_table, value AS id, bool_or(kept) AS kept
    FROM judged_cells
    WHERE column_name = 'id'
    GROUP BY ALL
)
SELECT
    child_table,
    child_column,
    parent_table,
    count(*) AS child_rows,
    count(*) FILTER (kept) AS valid_rows,
    count(*) FILTER (kept IS NOT TRUE) AS orphan_rows,
    count(DISTINCT id) FILTER (kept IS NOT TRUE) AS orphan_keys,
    count(*) FILTER (NOT kept) AS rejected_parent_rows
FROM children
LEFT JOIN parents USING (parent_table, id)
GROUP BY ALL

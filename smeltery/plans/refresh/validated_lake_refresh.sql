WITH complete (name, id, status, priority, first_parent, second_parent, year) AS (
    SELECT 'departments', id, '', '', '', '', year_founded_date FROM silver_departments
    UNION ALL SELECT 'client_accounts', id, status, '', '', '', year_contract_start
    FROM silver_clients
    UNION ALL SELECT 'employees', id, '', '', department_id, '', year_hire_date
    FROM silver_employees
    UNION ALL SELECT 'salary_history', id, '', '', employee_id, '', year_effective_date
    FROM silver_salary_history
    UNION ALL SELECT 'projects', id, status, priority, department_id, client_id, year_start_date
    FROM silver_projects
    UNION ALL SELECT 'tasks', id, status, priority, assigned_to, project_id, year_created_date
    FROM silver_tasks
), offences AS (
    SELECT DISTINCT * EXCLUDE (id) FROM allowed_value_violations
), checked AS (
    SELECT
        c.*,
        coalesce(s.value, p.value) IS NOT NULL AS respelled,
        (s.value IS NULL OR s.suggestion IS NOT NULL)
            AND (p.value IS NULL OR p.suggestion IS NOT NULL) AS allowed
    FROM complete AS c
    LEFT JOIN offences AS s ON (s.table_name, s.column_name, s.value) = (name, 'status', status)
    LEFT JOIN offences AS p ON (p.table_name, p.column_name, p.value) = (name, 'priority', priority)
), placed AS (
    SELECT * FROM checked WHERE allowed AND first_parent IN (SELECT id FROM silver_departments)
), ordered AS (
    SELECT id
    FROM placed
    WHERE name = 'projects'
        AND second_parent IN (SELECT id FROM checked WHERE name = 'client_accounts' AND allowed)
), judged AS (
    SELECT
        *,
        first_parent IN (SELECT id FROM silver_departments) AS has_department,
        first_parent IN (SELECT id FROM placed WHERE name = 'employees') AS has_employee,
        second_parent IN (SELECT id FROM checked WHERE name = 'client_accounts' AND allowed)
            AS has_client,
        second_parent IN (SELECT id FROM ordered) AS has_project
    FROM checked
), outcomes AS (
    SELECT
        *,
        allowed AND CASE name
            WHEN 'employees' THEN has_department
            WHEN 'salary_history' THEN has_employee
            WHEN 'projects' THEN has_department AND has_client
            WHEN 'tasks' THEN has_employee AND has_project
            ELSE true
        END AS stored
    FROM judged
), sizes (name, rows_in) AS (
    SELECT 'departments', count(*) FROM departments
    UNION ALL SELECT 'client_accounts', count(*) FROM client_accounts
    UNION ALL SELECT 'employees', count(*) FROM employees
    UNION ALL SELECT 'salary_history', count(*) FROM salary_history
    UNION ALL SELECT 'projects', count(*) FROM projects
    UNION ALL SELECT 'tasks', count(*) FROM tasks
)
SELECT
    name AS table_name,
    rows_in,
    rows_in - count(id) AS incomplete_rows,
    count(*) FILTER (NOT allowed) AS disallowed_rows,
    count(*) FILTER (allowed AND NOT stored) AS orphan_rows,
    count(*) FILTER (stored) AS rows_out,
    count(*) FILTER (stored AND respelled) AS relabelled_rows,
    count(*) FILTER (stored AND coalesce(year, 0) = 0) AS year_zero_rows
FROM sizes
LEFT JOIN outcomes USING (name)
GROUP BY name, rows_in

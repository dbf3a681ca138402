SELECT *
FROM (VALUES
    ('departments', 'departments.csv', ['id', 'manager_id']),
    ('employees', 'employees.json',
        ['id', 'department_id', 'employment_type', 'education', 'hire_date']),
    ('salary_history', 'salary_history.parquet', ['id', 'employee_id', 'department_id']),
    ('client_accounts', 'clients.csv', ['id', 'account_manager_id']),
    ('tasks', 'tasks.json', ['id', 'project_id', 'assigned_to']),
    ('projects', 'projects.parquet', ['id', 'department_id', 'client_id'])
) AS rules (table_name, datasource, required)

-- Every value of the six raw tables as text, with its type and a number for its row.
WITH
    d AS (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM departments),
    e AS (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM employees),
    s AS (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM salary_history),
    c AS (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM client_accounts),
    t AS (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM tasks),
    p AS (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] FROM projects),
    stacked AS (
        SELECT 'departments' AS table_name, * FROM d
        UNION ALL BY NAME SELECT 'employees' AS table_name, * FROM e
        UNION ALL BY NAME SELECT 'salary_history' AS table_name, * FROM s
        UNION ALL BY NAME SELECT 'client_accounts' AS table_name, * FROM c
        UNION ALL BY NAME SELECT 'tasks' AS table_name, * FROM t
        UNION ALL BY NAME SELECT 'projects' AS table_name, * FROM p
    )
SELECT table_name, row_id, column_name, cell[1] AS value, cell[2] AS column_type
FROM (
    UNPIVOT (SELECT row_number() OVER () AS row_id, * FROM stacked)
    ON COLUMNS(* EXCLUDE (table_name, row_id))
    INTO NAME column_name VALUE cell
)

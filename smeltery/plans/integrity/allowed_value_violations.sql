WITH cells (table_name, id, column_name, value) AS (
    SELECT 'tasks', id, 'status', status FROM silver_tasks
    UNION ALL SELECT 'tasks', id, 'priority', priority FROM silver_tasks
    UNION ALL SELECT 'projects', id, 'status', status FROM silver_projects
    UNION ALL SELECT 'projects', id, 'priority', priority FROM silver_projects
    UNION ALL SELECT 'client_accounts', id, 'status', status FROM silver_clients
)
SELECT c.*, label AS suggestion
FROM cells AS c
LEFT JOIN allowed_values AS a
    ON c.table_name = a.table_name
    AND c.column_name = a.column_name
    AND regexp_replace($ascii_lower(value), '[ \t_-]', '', 'g') = replace(lower(label), ' ', '')
WHERE value <> 'Unknown' AND label IS DISTINCT FROM (value)

SELECT
    employee_id,
    declared_projects,
    count(DISTINCT project_id) AS actual_projects,
    count(id) AS tasks,
    count(id) FILTER (status <> 'Done') AS open_tasks,
    coalesce(sum(estimated_hours) FILTER (status <> 'Done'), 0)::BIGINT AS open_hours,
    actual_projects - declared_projects AS project_gap
FROM (
    SELECT id AS employee_id, max(projects_assigned) AS declared_projects
    FROM silver_employees GROUP BY id
)
LEFT JOIN silver_tasks ON assigned_to = employee_id
GROUP BY employee_id, declared_projects

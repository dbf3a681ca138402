SELECT
    project_id,
    count(id) AS tasks,
    count(id) FILTER (status = 'Done') AS done_tasks,
    count(id) FILTER (status <> 'Done' AND $known_date(due_date) < DATE '2025-06-30')
        AS overdue_tasks,
    count(id) FILTER (status <> 'Done' AND $known_date(due_date) IS NULL) AS undated_tasks,
    count(DISTINCT assigned_to) AS assignees,
    coalesce(sum(estimated_hours), 0)::BIGINT AS estimated_hours,
    coalesce(sum(actual_hours), 0)::BIGINT AS actual_hours,
    100 * done_tasks / nullif(count(id), 0) AS done_pct
FROM (SELECT DISTINCT id AS project_id FROM silver_projects)
LEFT JOIN silver_tasks USING (project_id)
GROUP BY project_id

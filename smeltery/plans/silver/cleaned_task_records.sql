-- The full export and the updates, cleaned alike. Rows of the export have no update_id.
SELECT
    * EXCLUDE (update_id, changed_at),
    year($readable_date(created_date))::INTEGER AS year_created_date,
    month($readable_date(created_date))::INTEGER AS month_created_date,
    day($readable_date(created_date))::INTEGER AS day_created_date,
    update_id,
    changed_at
FROM (
    SELECT * REPLACE (
        coalesce($present(name), 'Unknown') AS name,
        coalesce($present(description), 'Unknown') AS description,
        coalesce($present(status), 'Unknown') AS status,
        coalesce($present(priority), 'Unknown') AS priority,
        coalesce($present(created_date), '0000-01-01') AS created_date,
        coalesce($present(due_date), '0000-01-01') AS due_date,
        coalesce(estimated_hours, 0) AS estimated_hours,
        coalesce(actual_hours, 0) AS actual_hours,
        coalesce($present(dependencies), '0') AS dependencies,
        coalesce($present(tags), 'Not available') AS tags
    )
    FROM (FROM tasks UNION ALL BY NAME FROM task_updates)
    WHERE NOT ($missing(id) OR $missing(project_id) OR $missing(assigned_to))
)

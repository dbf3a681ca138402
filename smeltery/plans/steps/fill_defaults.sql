SELECT * REPLACE (
    coalesce(name, 'Unknown') AS name,
    coalesce(description, 'Unknown') AS description,
    coalesce(status, 'Unknown') AS status,
    coalesce(priority, 'Unknown') AS priority,
    coalesce(created_date, '0000-01-01') AS created_date,
    coalesce(due_date, '0000-01-01') AS due_date,
    coalesce(estimated_hours, 0) AS estimated_hours,
    coalesce(actual_hours, 0) AS actual_hours,
    coalesce(dependencies, '0') AS dependencies,
    coalesce(tags, 'Not available') AS tags
)
FROM normalize_missing

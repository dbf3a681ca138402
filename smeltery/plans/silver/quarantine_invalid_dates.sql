SELECT
    id,
    created_date AS raw_created_date,
    CASE WHEN $missing(created_date) THEN 'missing'
        WHEN known IS NULL THEN 'invalid' ELSE 'valid' END
        AS date_state,
    coalesce($date_text(known), '0000-01-01') AS created_date,
    coalesce(year(known), 0)::INTEGER AS year_created_date,
    coalesce(month(known), 1)::INTEGER AS month_created_date,
    coalesce(day(known), 1)::INTEGER AS day_created_date
FROM (SELECT *, $known_date(created_date) AS known FROM tasks)
WHERE NOT ($missing(id) OR $missing(project_id) OR $missing(assigned_to))

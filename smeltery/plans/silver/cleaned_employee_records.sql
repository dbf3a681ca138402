-- The full export and the updates, cleaned alike. Rows of the export have no update_id.
SELECT
    id,
    department_id,
    coalesce($present(position), 'Unknown') AS position,
    hire_date,
    salary,
    coalesce($present(performance_score), 0) AS performance_score,
    coalesce($present(skills), 'Not available') AS skills,
    education,
    coalesce(years_experience, 0) AS years_experience,
    coalesce($present(certifications), 'Not available') AS certifications,
    coalesce(projects_assigned, 0) AS projects_assigned,
    coalesce(is_manager, false) AS is_manager,
    coalesce($present(work_location), 'Unknown') AS work_location,
    employment_type,
    coalesce($present(last_review_date), '0000-01-01') AS last_review_date,
    coalesce($present(next_review_date), '0000-01-01') AS next_review_date,
    coalesce(overtime_hours, 0) AS overtime_hours,
    coalesce(vacation_days_used, 0) AS vacation_days_used,
    coalesce(vacation_days_remaining, 0) AS vacation_days_remaining,
    year($readable_date(hire_date))::INTEGER AS year_hire_date,
    month($readable_date(hire_date))::INTEGER AS month_hire_date,
    day($readable_date(hire_date))::INTEGER AS day_hire_date,
    update_id,
    changed_at
FROM (FROM employees UNION ALL BY NAME FROM employee_updates)
WHERE NOT (
    $missing(id) OR $missing(department_id) OR $missing(employment_type) OR $missing(education)
    OR $missing(hire_date)
)

SELECT
    id,
    coalesce($present(name), 'Unknown') AS name,
    department_id,
    client_id,
    coalesce($date_text(start_date), '0000-01-01') AS start_date,
    coalesce($date_text(end_date), '0000-01-01') AS end_date,
    coalesce($present(status), 'Unknown') AS status,
    coalesce(budget, 0)::DOUBLE AS budget,
    coalesce($present(priority), 'Unknown') AS priority,
    coalesce($present(description), 'Unknown') AS description,
    coalesce([item FOR item IN technologies IF trim(item, ' ') <> ''], []) AS technologies,
    coalesce(TRY_CAST(team_size AS INTEGER), 0) AS team_size,
    coalesce($present(risk_level), 'Unknown') AS risk_level,
    coalesce($present(success_metrics), 'Unknown') AS success_metrics,
    coalesce($present(actual_cost), 0) AS actual_cost,
    coalesce($date_text(estimated_completion_date), '0000-01-01') AS estimated_completion_date,
    coalesce($present(project_type), 'Unknown') AS project_type,
    coalesce($present(complexity), 'Unknown') AS complexity,
    coalesce(TRY_CAST(dependencies AS INTEGER), 0) AS dependencies,
    coalesce(TRY_CAST(milestones_completed AS INTEGER), 0) AS milestones_completed,
    coalesce(TRY_CAST(total_milestones AS INTEGER), 0) AS total_milestones,
    coalesce($present(quality_score), 0) AS quality_score,
    coalesce($present(customer_feedback), 'Unknown') AS customer_feedback,
    coalesce($present(resource_utilization), 0) AS resource_utilization,
    coalesce(year(start_date), 0)::INTEGER AS year_start_date,
    coalesce(month(start_date), 1)::INTEGER AS month_start_date,
    coalesce(day(start_date), 1)::INTEGER AS day_start_date
FROM projects
WHERE NOT ($missing(id) OR $missing(department_id) OR $missing(client_id))

SELECT
    *,
    year($readable_date(founded_date))::INTEGER AS year_founded_date,
    month($readable_date(founded_date))::INTEGER AS month_founded_date,
    day($readable_date(founded_date))::INTEGER AS day_founded_date
FROM (
    SELECT
        id,
        $present(name) AS name,
        coalesce($present(budget), '0.0') AS budget,
        coalesce($present(location), 'Unknown') AS location,
        manager_id,
        coalesce($present(headcount), '0') AS headcount,
        coalesce($present(founded_date), '0000-01-01') AS founded_date,
        coalesce($present(description), 'Unknown') AS description,
        coalesce($present(tech_stack), 'Not available') AS tech_stack,
        coalesce($present(quarterly_budget), '0.0') AS quarterly_budget,
        coalesce($present(yearly_revenue), '0.0') AS yearly_revenue,
        $present(cost_center) AS cost_center,
        coalesce($present(region), 'Unknown') AS region,
        coalesce($present(office_size), '0') AS office_size,
        coalesce($present(last_audit_date), '0000-01-01') AS last_audit_date
    FROM departments
    WHERE NOT ($missing(id) OR $missing(manager_id))
)

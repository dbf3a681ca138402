SELECT
    project_id,
    currency,
    count(*) AS tasks,
    sum(hours)::BIGINT AS hours,
    sum(hours * salary::DOUBLE / 160) AS labour_cost
FROM (
    SELECT
        *,
        IF(actual_hours > 0, actual_hours, estimated_hours) AS hours,
        $known_date(created_date) AS created
    FROM silver_tasks
)
LEFT JOIN salary_periods
    ON employee_id = assigned_to AND valid_from <= created AND coalesce(valid_to > created, true)
GROUP BY project_id, currency

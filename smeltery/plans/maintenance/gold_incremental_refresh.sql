SELECT
    d.region,
    department_id,
    d.name AS department_name,
    sum($whole(budget))::BIGINT AS total_budget,
    sum($whole(cost_center))::BIGINT AS total_cost_center,
    count(*) AS total_employees,
    count(DISTINCT position) AS total_positions,
    sum(salary)::DOUBLE AS total_salary_cost,
    avg(salary) AS avg_salary,
    avg(performance_score::DOUBLE) AS avg_performance,
    sum(projects_assigned)::BIGINT AS total_projects,
    total_budget - total_cost_center AS budget_available,
    budget_available < 0 AS required_review_department_cost,
    $cents(100 * total_salary_cost / nullif(total_budget, 0)) AS salary_budget_ratio,
    $cents(total_budget / total_employees) AS budget_per_employee,
    $cents(total_cost_center / total_employees) AS cost_center_per_employee,
    count(update_id) > 0 OR department_id IN (
        SELECT department_id
        FROM silver_employees
        WHERE id IN (SELECT id FROM silver_employees_upsert WHERE update_id IS NOT NULL)
    ) AS refreshed
FROM silver_employees_upsert AS e
JOIN silver_departments AS d ON e.department_id = d.id
GROUP BY d.region, department_id, d.name

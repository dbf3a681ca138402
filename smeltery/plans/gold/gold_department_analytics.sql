SELECT
    region,
    department_id,
    department_name,
    sum(budget)::BIGINT AS total_budget,
    sum(cost_center)::BIGINT AS total_cost_center,
    count(*) AS total_employees,
    count(DISTINCT position) AS total_positions,
    sum(salary)::DOUBLE AS total_salary_cost,
    total_salary_cost / nullif(count(salary), 0) AS avg_salary,
    sum(performance_score::DOUBLE) / count(*) AS avg_performance,
    sum(projects_assigned)::BIGINT AS total_projects,
    total_budget - total_cost_center AS budget_available,
    budget_available < 0 AS required_review_department_cost,
    $cents(100 * total_salary_cost / nullif(total_budget, 0)) AS salary_budget_ratio,
    $cents(total_budget / total_employees) AS budget_per_employee,
    $cents(total_cost_center / total_employees) AS cost_center_per_employee
FROM employee_department_pairs
GROUP BY region, department_id, department_name

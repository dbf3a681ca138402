SELECT
    count(*) AS departments,
    count(DISTINCT region) AS regions,
    sum(total_budget)::BIGINT AS total_budget,
    sum(total_salary_cost) AS total_salary_cost,
    sum(total_employees)::BIGINT AS total_employees,
    sum(total_projects)::BIGINT AS total_projects,
    sum(total_projects) / sum(total_employees) AS projects_per_employee,
    100 * sum(total_salary_cost) / nullif(sum(total_budget), 0) AS salary_budget_pct,
    min(avg_performance) AS min_performance,
    max(avg_performance) AS max_performance,
    min(budget_per_employee) AS min_budget_per_employee,
    max(budget_per_employee) AS max_budget_per_employee
FROM gold_department_analytics

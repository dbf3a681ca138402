SELECT
    region,
    department_id,
    department_name,
    $rank(avg_performance) AS performance_rank,
    $rank(total_budget) AS budget_rank,
    $rank(avg_salary) AS salary_rank,
    $rank(budget_per_employee) AS budget_per_employee_rank,
    100 * total_budget / nullif(sum(total_budget) OVER (), 0) AS budget_share_pct,
    100 * total_projects / nullif(sum(total_projects) OVER (), 0) AS project_share_pct,
    total_projects / total_employees AS projects_per_employee,
    performance_rank <= 5 AS top_five
FROM gold_department_analytics

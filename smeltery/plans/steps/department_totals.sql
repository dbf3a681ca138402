SELECT * EXCLUDE (
    budget_available, required_review_department_cost, salary_budget_ratio, budget_per_employee,
    cost_center_per_employee
)
FROM gold_department_analytics

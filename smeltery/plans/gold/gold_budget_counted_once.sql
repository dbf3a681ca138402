SELECT
    *,
    budget - cost_center AS budget_available,
    budget < cost_center AS required_review_department_cost,
    $cents(100 * total_salary_cost / nullif(budget, 0)) AS salary_budget_ratio,
    $cents(budget / total_employees) AS budget_per_employee,
    $cents(cost_center / total_employees) AS cost_center_per_employee
FROM (
    SELECT
        id AS department_id,
        max(name) AS department_name,
        max(region) AS region,
        max($whole(budget)) AS budget,
        max($whole(cost_center)) AS cost_center
    FROM silver_departments
    GROUP BY id
)
JOIN (
    SELECT department_id, count(*) AS total_employees, sum(salary)::DOUBLE AS total_salary_cost
    FROM silver_employees
    GROUP BY department_id
) USING (department_id)

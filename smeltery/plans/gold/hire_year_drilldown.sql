SELECT
    CASE grouping(region, department_id, hire_year)
        WHEN 7 THEN 0 WHEN 3 THEN 1 WHEN 1 THEN 2 ELSE 3
    END AS level,
    region,
    department_id,
    department_name,
    hire_year,
    count(*) AS total_employees,
    count(DISTINCT position) AS total_positions,
    sum(budget)::BIGINT AS total_budget,
    sum(salary)::DOUBLE AS total_salary_cost,
    avg(salary) AS avg_salary,
    avg(performance_score::DOUBLE) AS avg_performance,
    sum(projects_assigned)::BIGINT AS total_projects
FROM (SELECT *, year_hire_date AS hire_year FROM employee_department_pairs)
GROUP BY ROLLUP (region, (department_id, department_name), hire_year)
HAVING count(*) > 0

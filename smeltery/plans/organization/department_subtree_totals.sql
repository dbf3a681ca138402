SELECT
    ancestor AS department_id,
    count(DISTINCT department_id) AS departments,
    max(steps) AS levels_below,
    count(id) FILTER (steps = 0) AS own_employees,
    count(id) AS total_employees,
    coalesce(sum(salary), 0)::BIGINT AS total_salary
FROM department_ancestors
JOIN department_reporting_chain USING (department_id)
LEFT JOIN silver_employees USING (department_id)
WHERE state = 'rooted'
GROUP BY ancestor

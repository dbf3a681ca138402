SELECT
    step,
    outcome,
    count(judged.step) AS employees,
    100 * count(judged.step) / nullif((SELECT count(*) FROM employees), 0) AS share_pct,
    coalesce(sum(salary), 0)::BIGINT AS total_salary
FROM (VALUES
    (1, 'missing_id'), (2, 'missing_department_id'), (3, 'missing_employment_type'),
    (4, 'missing_education'), (5, 'missing_hire_date'), (6, 'department_absent'),
    (7, 'department_rejected'), (8, 'reaches_gold')
) AS outcomes (step, outcome)
LEFT JOIN (
    SELECT
        salary,
        CASE
            WHEN $missing(id) THEN 1
            WHEN $missing(department_id) THEN 2
            WHEN $missing(employment_type) THEN 3
            WHEN $missing(education) THEN 4
            WHEN $missing(hire_date) THEN 5
            WHEN department_id IN (SELECT id FROM silver_departments) THEN 8
            WHEN department_id IN (SELECT id FROM departments) THEN 7
            ELSE 6
        END AS step
    FROM employees
) AS judged USING (step)
GROUP BY step, outcome

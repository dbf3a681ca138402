SELECT
    e.id,
    e.salary,
    p.salary AS history_salary,
    p.valid_from,
    CASE
        WHEN p.salary IS NULL THEN 'no_history'
        WHEN e.salary IS NULL THEN 'recovered'
        WHEN e.salary = p.salary THEN 'match'
        ELSE 'mismatch'
    END AS outcome,
    coalesce(e.salary, p.salary) AS best_salary
FROM silver_employees AS e
LEFT JOIN salary_periods AS p
    ON p.employee_id = e.id
    AND p.valid_from <= DATE '2025-06-30'
    AND coalesce(p.valid_to > DATE '2025-06-30', true)

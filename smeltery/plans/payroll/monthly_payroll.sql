SELECT month_start::DATE AS month_start, department_id, currency, count(*) AS employees,
    sum(salary)::BIGINT AS payroll
FROM generate_series(DATE '2015-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months (month_start)
JOIN salary_periods ON valid_from <= month_start AND coalesce(valid_to > month_start, true)
GROUP BY ALL

SELECT
    employee_id,
    valid_from,
    lead(valid_from) OVER timeline AS valid_to,
    department_id,
    salary,
    currency,
    lag(salary) OVER timeline AS previous_salary,
    CASE WHEN currency = lag(currency) OVER timeline
        THEN 100 * (salary - previous_salary) / previous_salary END AS raise_pct
FROM (
    SELECT DISTINCT ON (employee_id, effective_date) *, effective_date::DATE AS valid_from
    FROM silver_salary_history
    WHERE salary > 0 AND year_effective_date > 0
    ORDER BY salary DESC, department_id DESC, currency DESC
)
WINDOW timeline AS (PARTITION BY employee_id ORDER BY valid_from)

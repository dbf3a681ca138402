SELECT
    *,
    CASE WHEN budget > 0 THEN 100 * salary_cost / budget END AS salary_budget_pct,
    CASE
        WHEN salary_budget_pct IS NULL THEN 'Gray'
        WHEN salary_cost > budget THEN 'Red'
        WHEN salary_budget_pct >= 90 THEN 'Yellow'
        ELSE 'Green'
    END AS flag
FROM (SELECT id AS department_id, max($whole(budget)) AS budget FROM silver_departments GROUP BY id)
LEFT JOIN (
    SELECT department_id, sum(salary)::BIGINT AS salary_cost FROM silver_employees GROUP BY ALL
) USING (department_id)

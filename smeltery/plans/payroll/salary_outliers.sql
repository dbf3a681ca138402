SELECT id, employee_id, position, currency, salary, q1, q3, IF(salary < q1, 'low', 'high') AS side
FROM silver_salary_history
JOIN (
    SELECT
        position,
        currency,
        list(salary ORDER BY salary)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(salary ORDER BY salary)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM silver_salary_history
    WHERE salary > 0
    GROUP BY position, currency
) USING (position, currency)
WHERE salary > 0 AND salary NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)

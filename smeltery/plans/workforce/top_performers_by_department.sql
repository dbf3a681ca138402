SELECT
    department_id,
    row_number() OVER (PARTITION BY department_id ORDER BY max(performance_score) DESC, id)::INTEGER
        AS place,
    id AS employee_id,
    max(performance_score) AS performance_score
FROM placed_employees
WHERE performance_score > 0 AND performance_score <= 5
GROUP BY department_id, id
QUALIFY place <= 5

SELECT
    department_id, kind, entry, count(DISTINCT id) AS holders, 100 * holders / people AS holder_pct
FROM (
    SELECT department_id, id, 'skill' AS kind, unnest($entries(skills)) AS entry
    FROM placed_employees
    UNION ALL
    SELECT department_id, id, 'certification', unnest($entries(certifications))
    FROM placed_employees
)
JOIN (
    SELECT department_id, count(DISTINCT id) AS people FROM placed_employees GROUP BY department_id
) USING (department_id)
GROUP BY department_id, kind, entry, people

SELECT *, raw_employees - declared AS difference, raw_employees = declared AS agrees
FROM (
    SELECT
        d.id AS department_id,
        max($whole(headcount)) AS declared,
        (SELECT count(DISTINCT $present(e.id)) FROM employees AS e WHERE e.department_id = d.id)
            AS raw_employees,
        (SELECT count(DISTINCT e.id) FROM silver_employees AS e WHERE e.department_id = d.id)
            AS silver_employees
    FROM silver_departments AS d
    GROUP BY d.id
)

SELECT
    department_id,
    count(*) AS employees,
    list_sort(list(DISTINCT position)) AS positions,
    list_sort(list(DISTINCT education)) AS educations,
    min($level(education)) AS min_level,
    max($level(education)) AS max_level,
    avg($level(education)) AS avg_level
FROM placed_employees
GROUP BY department_id

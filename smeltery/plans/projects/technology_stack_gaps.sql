WITH stacks AS (
    SELECT id AS department_id, unnest($entries(tech_stack)) AS technology FROM silver_departments
), skilled AS (
    SELECT id, department_id, unnest($entries(skills)) AS technology FROM silver_employees
)
SELECT
    department_id,
    technology,
    projects,
    count(stacks.technology) > 0 AS in_stack,
    count(DISTINCT skilled.id) AS skilled_employees
FROM (
    SELECT department_id, technology, count(DISTINCT id) AS projects
    FROM (SELECT id, department_id, unnest(technologies) AS technology FROM silver_projects)
    WHERE department_id IN (SELECT id FROM silver_departments)
    GROUP BY ALL
)
LEFT JOIN stacks USING (department_id, technology)
LEFT JOIN skilled USING (department_id, technology)
GROUP BY ALL

-- Every department with each department on its way up, itself included, until the way repeats.
WITH RECURSIVE links AS (
    SELECT d.id AS department_id, nullif(min(e.department_id), d.id) AS parent_id
    FROM (SELECT id, min(manager_id) AS manager_id FROM silver_departments GROUP BY id) AS d
    LEFT JOIN (
        SELECT * FROM employees WHERE department_id IN (SELECT id FROM silver_departments)
    ) AS e ON e.id = d.manager_id
    GROUP BY d.id
), walk (department_id, ancestor, next_ancestor, passed) AS (
    SELECT department_id, department_id, parent_id, [department_id] FROM links
    UNION ALL
    SELECT walk.department_id, next_ancestor, parent_id, list_append(passed, next_ancestor)
    FROM walk
    JOIN links ON links.department_id = next_ancestor
    WHERE NOT list_contains(passed, next_ancestor)
)
SELECT department_id, ancestor, next_ancestor, (len(passed) - 1)::INTEGER AS steps FROM walk

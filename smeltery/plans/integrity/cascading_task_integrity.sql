WITH sound_projects AS (
    SELECT id
    FROM silver_projects
    WHERE department_id IN (SELECT id FROM silver_departments)
        AND client_id IN (SELECT id FROM silver_clients)
), judged AS (
    SELECT
        id,
        project_id,
        assigned_to,
        CASE
            WHEN project_id IN (SELECT id FROM sound_projects) THEN 'valid'
            WHEN project_id IN (SELECT id FROM silver_projects) THEN 'orphaned'
            ELSE 'absent'
        END AS project_state,
        CASE
            WHEN assigned_to IN (SELECT id FROM placed_employees) THEN 'valid'
            WHEN assigned_to IN (SELECT id FROM silver_employees) THEN 'orphaned'
            ELSE 'absent'
        END AS assignee_state
    FROM silver_tasks
)
SELECT *, project_state = 'valid' AND assignee_state = 'valid' AS is_valid FROM judged

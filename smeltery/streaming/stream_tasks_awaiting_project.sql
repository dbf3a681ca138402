SELECT id, project_id, IF(project_id IN (SELECT id
FROM silver_projects), 'released', 'waiting') AS state
FROM silver_tasks

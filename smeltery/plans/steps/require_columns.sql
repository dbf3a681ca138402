SELECT * FROM tasks WHERE NOT ($missing(id) OR $missing(project_id) OR $missing(assigned_to))

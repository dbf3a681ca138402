SELECT * FROM silver_projects

SELECT * FROM silver_tasks

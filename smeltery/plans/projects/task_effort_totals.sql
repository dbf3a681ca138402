SELECT
    count(*) AS tasks,
    sum(estimated_hours)::BIGINT AS total_estimated_hours,
    avg(estimated_hours) AS avg_estimated_hours,
    sum(actual_hours)::BIGINT AS total_actual_hours,
    avg(actual_hours) AS avg_actual_hours
FROM silver_tasks

-- The number of data files depends on their size, and is left out.
SELECT
    year_created_date,
    month_created_date,
    count(*) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    count(DISTINCT day_created_date) AS distinct_days,
    sum(estimated_hours)::BIGINT AS total_estimated_hours
FROM silver_tasks
GROUP BY ALL

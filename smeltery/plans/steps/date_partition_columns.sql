SELECT
    id,
    created_date,
    year($readable_date(created_date))::INTEGER AS year_created_date,
    month($readable_date(created_date))::INTEGER AS month_created_date,
    day($readable_date(created_date))::INTEGER AS day_created_date
FROM tasks

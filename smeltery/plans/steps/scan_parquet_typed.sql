SELECT * REPLACE (
    $date_text(start_date) AS start_date,
    $date_text(end_date) AS end_date,
    $date_text(estimated_completion_date) AS estimated_completion_date
)
FROM projects

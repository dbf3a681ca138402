SELECT
    stored.id,
    raw_created_date,
    coalesce($date_text(corrected), created_date) AS created_date,
    coalesce(year(corrected), year_created_date)::INTEGER AS year_created_date,
    coalesce(month(corrected), month_created_date)::INTEGER AS month_created_date,
    coalesce(day(corrected), day_created_date)::INTEGER AS day_created_date,
    corrected IS NOT NULL AS repaired
FROM quarantine_invalid_dates AS stored
LEFT JOIN (
    SELECT DISTINCT ON (id) id, $known_date(created_date) AS corrected
    FROM task_updates
    WHERE corrected IS NOT NULL
    ORDER BY changed_at DESC, update_id DESC
) AS corrections ON corrections.id = stored.id AND stored.year_created_date = 0

SELECT
    event_id,
    user_id,
    coalesce($present(event_type), 'Unknown') AS event_type,
    coalesce($present(value), 0) AS value,
    coalesce($date_text(ts), '0000-01-01') AS event_date,
    coalesce(year(ts), 0)::INTEGER AS year_event_date,
    coalesce(month(ts), 1)::INTEGER AS month_event_date,
    coalesce(day(ts), 1)::INTEGER AS day_event_date
FROM events
WHERE event_id IS NOT NULL AND user_id IS NOT NULL

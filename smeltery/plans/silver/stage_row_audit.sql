WITH totals AS (
    SELECT
        table_name,
        count(DISTINCT row_id) AS raw_rows,
        count(DISTINCT row_id) FILTER (kept) AS kept_rows,
        count(value) FILTER (missing) AS nulled,
        count(*) FILTER (
            kept AND missing
            AND NOT (table_name = 'departments' AND column_name IN ('name', 'cost_center'))
            AND NOT (table_name = 'employees' AND column_name IN (
                'salary', 'name', 'email', 'phone', 'address', 'emergency_contact',
                'emergency_phone', 'attendance_rate', 'training_hours', 'sick_days'
            ))
        ) AS filled
    FROM judged_cells
    GROUP BY table_name
)
SELECT table_name, stage, rows_in, rows_out, rows_in - rows_out AS rows_dropped, cells_changed
FROM totals, LATERAL (VALUES
    ('normalize', raw_rows, raw_rows, nulled),
    ('require', raw_rows, kept_rows, 0),
    ('fill', kept_rows, kept_rows, filled)
) AS stages (stage, rows_in, rows_out, cells_changed)

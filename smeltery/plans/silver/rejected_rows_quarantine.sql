SELECT
    table_name,
    any_value(value) FILTER (column_name = 'id' AND NOT missing) AS id,
    list(column_name ORDER BY column_name) FILTER (missing AND list_contains(required, column_name))
        AS missing_columns
FROM judged_cells
WHERE NOT kept
GROUP BY table_name, row_id

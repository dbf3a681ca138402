SELECT
    any_value(value) FILTER (column_name = 'id') AS id,
    coalesce(list(column_name ORDER BY column_name) FILTER ($gap(value)), []) AS missing_columns,
    len(missing_columns)::INTEGER AS missing_count,
    $flag(100 * missing_count / count(*)) AS flag
FROM raw_cells
WHERE table_name = 'employees'
GROUP BY row_id

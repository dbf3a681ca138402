SELECT
    table_name,
    column_name,
    value,
    count(*) AS row_count,
    $missing(value) AS cleaned,
    $gap(value) AS profiled
FROM raw_cells
WHERE column_type = 'VARCHAR' AND (
    value IS NULL
    OR trim($ascii_lower(value), ' ' || chr(9))
        IN ('', '[]', '{}', 'null', 'none', 'n/a', 'na', 'nan', 'undefined')
)
GROUP BY table_name, column_name, value

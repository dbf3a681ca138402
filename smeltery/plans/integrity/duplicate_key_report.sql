WITH records AS (
    SELECT
        table_name,
        row_id,
        any_value(value) FILTER (column_name = 'id') AS id,
        list(value ORDER BY column_name) AS version
    FROM raw_cells
    GROUP BY table_name, row_id
), conflicts AS (
    SELECT table_name, id, list(column_name ORDER BY column_name) AS names
    FROM (
        SELECT table_name, id, column_name
        FROM raw_cells
        JOIN records USING (table_name, row_id)
        GROUP BY ALL
        HAVING count(DISTINCT [value]) > 1
    )
    GROUP BY ALL
)
SELECT table_name, id, row_count, versions, coalesce(names, []) AS conflicting_columns
FROM (
    SELECT table_name, id, count(*) AS row_count, count(DISTINCT version) AS versions
    FROM records
    GROUP BY ALL
)
LEFT JOIN conflicts USING (table_name, id)
WHERE row_count > 1 AND NOT $missing(id)

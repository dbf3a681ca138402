WITH gaps AS (
    SELECT table_name, row_id, column_name, count(*) OVER (PARTITION BY table_name, column_name)
        AS total
    FROM raw_cells
    WHERE $gap(value)
)
SELECT
    table_name,
    a.column_name AS column_a,
    b.column_name AS column_b,
    a.total AS missing_a,
    b.total AS missing_b,
    count(*) AS missing_both,
    count(*) / (a.total + b.total - count(*)) AS overlap
FROM gaps AS a
JOIN gaps AS b USING (table_name, row_id)
WHERE a.column_name < b.column_name
GROUP BY table_name, a.column_name, b.column_name, a.total, b.total

SELECT
    datasource,
    column_name AS "column",
    null_count,
    total AS "count",
    (hundredths + (2 * rest > total OR 2 * rest = total AND hundredths % 2 = 1)::INTEGER) / 100
        AS null_percentage,
    $flag(100 * null_count / total) AS flag
FROM (
    SELECT
        datasource,
        column_name,
        count(*) FILTER ($gap(value)) AS null_count,
        count(*) AS total,
        10000 * null_count // total AS hundredths,
        10000 * null_count % total AS rest
    FROM raw_cells
    JOIN source_rules USING (table_name)
    GROUP BY datasource, column_name
)

SELECT
    datasource,
    max("count") AS row_count,
    count(*) AS column_count,
    count(*) FILTER (null_count = 0) AS complete_columns,
    count(*) FILTER (flag = 'Green') AS green_columns,
    count(*) FILTER (flag = 'Yellow') AS yellow_columns,
    count(*) FILTER (flag = 'Red') AS red_columns,
    sum(null_count)::BIGINT AS missing_cells,
    100 * (1 - missing_cells / (row_count * column_count)) AS completeness_pct
FROM quality_report
GROUP BY datasource

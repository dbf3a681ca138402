SELECT
    count(*) AS column_count,
    sum("count")::BIGINT AS cells,
    sum(null_count)::BIGINT AS missing_cells,
    100 * (1 - missing_cells / cells) AS completeness_pct,
    count(*) FILTER (null_count = 0) AS complete_columns,
    100 * count(*) FILTER (flag = 'Green') / count(*) AS green_pct,
    100 * count(*) FILTER (flag = 'Yellow') / count(*) AS yellow_pct,
    100 * count(*) FILTER (flag = 'Red') / count(*) AS red_pct
FROM quality_report

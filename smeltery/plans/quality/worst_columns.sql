SELECT
    row_number() OVER (ORDER BY null_count / "count" DESC, datasource, "column")::INTEGER
        AS priority,
    * EXCLUDE (flag)
FROM quality_report
WHERE flag = 'Red'

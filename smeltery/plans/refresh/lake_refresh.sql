WITH raw AS (
    SELECT table_name, count(DISTINCT row_id) AS rows_in, count(DISTINCT row_id) FILTER (kept)
        AS kept
    FROM judged_cells
    GROUP BY table_name
)
SELECT
    'silver_' || split_part(datasource, '.', 1) AS job,
    'silver' AS layer,
    rows_in,
    kept AS rows_out,
    true AS succeeded
FROM raw
JOIN source_rules USING (table_name)
UNION ALL
SELECT 'gold_department_analytics', 'gold', (SELECT count(*) FROM silver_employees), count(*), true
FROM gold_department_analytics
UNION ALL
SELECT 'data_quality_report', 'quality', (SELECT sum(rows_in)::BIGINT FROM raw), count(*), true
FROM quality_report

SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (missing) AS filled,
    avg(coalesce(known, 0)) AS mean_with_fill,
    avg(known) AS mean_known,
    min(known) AS min_known,
    max(known) AS max_known
FROM (
    SELECT
        *,
        column_name IN (
            'performance_score', 'churn_risk_score', 'satisfaction_score', 'upsell_potential'
        ) AS is_float,
        CASE WHEN missing THEN NULL WHEN is_float THEN value::FLOAT ELSE value::DOUBLE END AS known
    FROM judged_cells
    WHERE kept AND (
        is_float
        OR column_name IN ('contract_value', 'annual_revenue', 'employee_count')
        OR column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
            AND NOT (table_name = 'employees'
                AND column_name IN ('salary', 'training_hours', 'sick_days'))
    )
)
GROUP BY ALL

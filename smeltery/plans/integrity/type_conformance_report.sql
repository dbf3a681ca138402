WITH typed AS (
    SELECT
        *,
        CASE
            WHEN column_name LIKE '%date' OR column_name = 'customer_since' THEN 'date'
            WHEN column_name IN ('contract_value', 'annual_revenue', 'employee_count') THEN 'int'
            WHEN column_name IN (
                'budget', 'headcount', 'quarterly_budget', 'yearly_revenue', 'cost_center',
                'office_size', 'churn_risk_score', 'satisfaction_score', 'upsell_potential'
            ) THEN 'number'
        END AS expected,
        NOT $missing(value) AND CASE expected
            WHEN 'date' THEN $readable_date(value) IS NULL
            WHEN 'int' THEN $int(value) IS NULL
            ELSE NOT $is_number(value)
        END AS bad
    FROM raw_cells
    WHERE column_type = 'VARCHAR'
)
SELECT
    table_name,
    column_name,
    expected,
    count($present(value)) AS present,
    count(*) FILTER (bad) AS unreadable,
    min(value) FILTER (bad) AS example
FROM typed
WHERE expected IS NOT NULL
GROUP BY ALL

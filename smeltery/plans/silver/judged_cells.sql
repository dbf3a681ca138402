-- Every raw value with whether cleaning takes it as missing and whether its row is kept.
SELECT
    *,
    CASE
        WHEN column_type = 'VARCHAR[]' THEN value IS NULL
        WHEN column_name IN ('contract_value', 'annual_revenue', 'employee_count')
            THEN $int(value) IS NULL
        WHEN column_name IN ('churn_risk_score', 'satisfaction_score', 'upsell_potential')
            THEN $float(value) IS NULL
        WHEN table_name = 'projects' AND column_type = 'BIGINT' AND column_name <> 'budget'
            THEN $int(value) IS NULL
        ELSE $missing(value)
    END AS missing,
    NOT bool_or(list_contains(required, column_name) AND $missing(value))
        OVER (PARTITION BY table_name, row_id) AS kept
FROM raw_cells
JOIN source_rules USING (table_name)

WITH states AS (
    SELECT *, (department_id, position, employment_type, salary, performance_score) AS state
    FROM cleaned_employee_records
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, changed_at
        ORDER BY
            update_id DESC, department_id DESC, position DESC, employment_type DESC,
            salary DESC NULLS LAST, performance_score DESC
    )
), opening AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM (
        lag(state) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    )
)
SELECT
    id,
    (row_number() OVER timeline)::INTEGER AS version,
    changed_at::TIMESTAMP AS valid_from,
    (lead(changed_at) OVER timeline)::TIMESTAMP AS valid_to,
    update_id,
    department_id,
    position,
    employment_type,
    salary,
    performance_score
FROM opening
WINDOW timeline AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)

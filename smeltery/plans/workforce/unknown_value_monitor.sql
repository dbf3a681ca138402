SELECT
    *,
    100 * affected / employees AS affected_pct,
    affected > 0 AS needs_review,
    rank() OVER (ORDER BY affected / employees DESC) AS review_priority
FROM (
    SELECT
        department_id,
        count(*) AS employees,
        count(*) FILTER (position = 'Unknown') AS unknown_positions,
        count(*) FILTER ($level(education) = 0) AS unknown_education,
        count(*) FILTER (position = 'Unknown' OR $level(education) = 0) AS affected
    FROM placed_employees
    GROUP BY department_id
)

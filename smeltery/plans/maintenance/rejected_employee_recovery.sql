WITH versions AS (
    SELECT
        $present(id) AS id,
        changed_at,
        update_id,
        [
            $present(department_id), $present(education), $present(employment_type),
            $present(hire_date)
        ] AS own
    FROM (SELECT * FROM employees UNION ALL BY NAME SELECT * FROM employee_updates)
), exported AS (
    SELECT *, id IS NOT NULL AND list_count(own) = 4 AS kept FROM versions WHERE update_id IS NULL
), updated AS (
    SELECT
        id,
        [
            any_value(own[1] ORDER BY changed_at DESC, update_id DESC),
            any_value(own[2] ORDER BY changed_at DESC, update_id DESC),
            any_value(own[3] ORDER BY changed_at DESC, update_id DESC),
            any_value(own[4] ORDER BY changed_at DESC, update_id DESC)
        ] AS later
    FROM versions
    WHERE update_id IS NOT NULL
    GROUP BY id
), paid AS (
    SELECT
        employee_id AS id,
        [arg_max(department_id, valid_from), NULL, NULL, min(valid_from)::VARCHAR] AS pay
    FROM salary_periods
    GROUP BY employee_id
), completed AS (
    SELECT
        *,
        ['department_id', 'education', 'employment_type', 'hire_date'] AS names,
        [coalesce(own[n], later[n], pay[n]) FOR n IN [1, 2, 3, 4]] AS best
    FROM exported
    LEFT JOIN updated USING (id)
    LEFT JOIN paid USING (id)
    WHERE NOT kept
)
SELECT
    id,
    best[1] AS department_id,
    best[3] AS employment_type,
    best[2] AS education,
    best[4] AS hire_date,
    [names[n] FOR n IN [1, 2, 3, 4] IF own[n] IS NULL AND later[n] IS NOT NULL] AS from_updates,
    [names[n] FOR n IN [1, 2, 3, 4] IF coalesce(own[n], later[n]) IS NULL AND pay[n] IS NOT NULL]
        AS from_history,
    CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN id IN (SELECT id FROM exported WHERE kept) THEN 'already_present'
        WHEN list_count(best) < 4 THEN 'incomplete'
        ELSE 'recovered'
    END AS outcome
FROM completed

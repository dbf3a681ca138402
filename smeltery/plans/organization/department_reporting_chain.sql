SELECT
    department_id,
    any_value(next_ancestor) FILTER (steps = 0) AS parent_id,
    any_value(ancestor) FILTER (next_ancestor IS NULL) AS top_id,
    any_value(steps) FILTER (next_ancestor IS NULL) AS depth,
    CASE
        WHEN top_id IS NOT NULL THEN 'rooted'
        WHEN bool_or(next_ancestor = department_id) THEN 'in_cycle'
        ELSE 'below_cycle'
    END AS state
FROM department_ancestors
GROUP BY department_id

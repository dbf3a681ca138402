SELECT
    changed_at::DATE AS day,
    count(*) AS updates,
    count(*) FILTER ($missing(id) OR $missing(project_id) OR $missing(assigned_to)) AS rejected,
    100 * rejected / updates AS rejected_pct,
    $flag(rejected_pct) AS flag
FROM (SELECT DISTINCT * FROM task_updates)
GROUP BY 1

SELECT
    department_id,
    status,
    count(*) AS projects,
    sum(budget) AS total_budget,
    count(*) FILTER (costed) AS costed_projects,
    count(*) FILTER (costed AND actual_cost > budget) AS over_budget_projects,
    100 * sum(actual_cost) FILTER (costed) / sum(budget) FILTER (costed) AS cost_budget_pct,
    100 * sum(milestones_completed) FILTER (total_milestones > 0)
        / sum(total_milestones) FILTER (total_milestones > 0) AS milestone_pct,
    avg(quality_score) FILTER (quality_score > 0) AS avg_quality,
    avg(resource_utilization) FILTER (resource_utilization > 0) AS avg_utilization
FROM (SELECT *, budget > 0 AND actual_cost > 0 AS costed FROM silver_projects)
GROUP BY department_id, status

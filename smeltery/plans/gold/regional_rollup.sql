SELECT
    region,
    count(*) AS departments,
    sum(total_employees)::BIGINT AS total_employees,
    sum(total_budget)::BIGINT AS total_budget,
    100 * sum(total_employees) / sum(sum(total_employees)) OVER () AS employee_share_pct,
    100 * sum(total_budget) / nullif(sum(sum(total_budget)) OVER (), 0) AS budget_share_pct,
    avg(avg_performance) AS avg_performance
FROM gold_department_analytics
GROUP BY region

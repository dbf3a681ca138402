SELECT
    account_manager_id,
    count(*) AS clients,
    sum(contract_value)::BIGINT AS contract_value,
    sum(contract_value * churn_risk_score::DOUBLE) AS value_at_risk,
    coalesce(sum(ordered), 0)::BIGINT AS projects,
    coalesce(sum(budget), 0) AS project_budget,
    count(*) FILTER (ordered IS NULL) AS clients_without_projects
FROM (
    SELECT DISTINCT ON (id) *
    FROM silver_clients
    ORDER BY contract_value DESC, account_manager_id DESC, churn_risk_score DESC
)
LEFT JOIN (
    SELECT client_id AS id, count(*) AS ordered, sum(budget) AS budget
    FROM silver_projects GROUP BY 1
) USING (id)
GROUP BY account_manager_id

SELECT id, budget, cost_center, $whole(budget) AS budget_amount,
    $whole(cost_center) AS cost_center_amount
FROM silver_departments

SELECT
    e.*,
    d.region,
    d.name AS department_name,
    d.location,
    d.manager_id,
    $whole(d.budget) AS budget,
    $whole(d.cost_center) AS cost_center
FROM silver_employees AS e
JOIN silver_departments AS d ON e.department_id = d.id

SELECT
    id,
    department_id,
    position,
    salary::DOUBLE AS salary,
    performance_score::DOUBLE AS performance_score,
    projects_assigned,
    $level(education) AS education,
    department_name AS departments_name,
    region AS departments_region,
    location AS departments_location,
    manager_id AS departments_manager_id,
    budget AS departments_budget,
    cost_center AS departments_cost_center
FROM employee_department_pairs

SELECT
    person_id,
    count(DISTINCT id) AS source_ids,
    count(*) AS source_rows,
    strftime(min($known_date(hire_date)), '%Y-%m-%d') AS hire_date,
    any_value($present(department_id) ORDER BY reviewed DESC, department_id DESC) AS department_id,
    any_value($present(position) ORDER BY reviewed DESC, position DESC) AS position,
    any_value($present(employment_type) ORDER BY reviewed DESC, employment_type DESC)
        AS employment_type,
    any_value($present(education) ORDER BY reviewed DESC, education DESC) AS education,
    any_value(salary ORDER BY reviewed DESC, salary DESC) AS salary,
    any_value($present(performance_score) ORDER BY reviewed DESC, performance_score DESC)
        AS performance_score,
    any_value(projects_assigned ORDER BY reviewed DESC, projects_assigned DESC) AS projects_assigned
FROM (SELECT *, $known_date(last_review_date) AS reviewed FROM employees)
JOIN employee_identity_clusters USING (id)
GROUP BY person_id

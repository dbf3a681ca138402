SELECT
    department_id,
    count(*) AS employees,
    avg(years_experience) AS avg_years_experience,
    avg(projects_assigned) AS avg_projects_assigned,
    avg(overtime_hours) AS avg_overtime_hours,
    avg(vacation_days_used) AS avg_vacation_days_used,
    avg(vacation_days_remaining) AS avg_vacation_days_remaining,
    100 * sum(vacation_days_used)
        / nullif(sum(vacation_days_used) + sum(vacation_days_remaining), 0) AS vacation_used_pct
FROM placed_employees
GROUP BY department_id

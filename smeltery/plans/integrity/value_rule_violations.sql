WITH verdicts (rule, violated) AS (
    SELECT 'department_budget', CASE WHEN $is_number(budget) THEN budget::DOUBLE <= 0 END
    FROM departments
    UNION ALL SELECT 'employee_salary', salary <= 0 FROM employees
    UNION ALL SELECT 'performance_range', $present(performance_score) NOT BETWEEN 0 AND 5
    FROM employees
    UNION ALL
    SELECT 'review_order', $known_date(next_review_date) < $known_date(last_review_date)
    FROM employees
    UNION ALL SELECT 'history_salary', salary <= 0 FROM salary_history
    UNION ALL SELECT 'task_dates', $known_date(due_date) < $known_date(created_date) FROM tasks
    UNION ALL
    SELECT
        'project_dates',
        IF(year(start_date) > 0 AND year(end_date) > 0, end_date < start_date, NULL)
    FROM projects
    UNION ALL SELECT 'project_cost', $present(actual_cost) < 0 FROM projects
    UNION ALL SELECT 'project_milestones', milestones_completed > total_milestones FROM projects
)
SELECT
    rule,
    count(violated) AS checked,
    count(*) FILTER (violated) AS violations,
    count(*) - count(violated) AS skipped
FROM verdicts
GROUP BY rule

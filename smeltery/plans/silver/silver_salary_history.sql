SELECT
    * REPLACE (
        coalesce(salary, 0) AS salary,
        coalesce($date_text(effective_date), '0000-01-01') AS effective_date,
        coalesce($present(change_reason), 'Unknown') AS change_reason,
        coalesce($present(position), 'Unknown') AS position,
        coalesce($present(currency), 'Unknown') AS currency,
        coalesce(bonus_amount, 0) AS bonus_amount,
        coalesce(stock_options, 0) AS stock_options
    ),
    coalesce(year(effective_date), 0)::INTEGER AS year_effective_date,
    coalesce(month(effective_date), 1)::INTEGER AS month_effective_date,
    coalesce(day(effective_date), 1)::INTEGER AS day_effective_date
FROM salary_history
WHERE NOT ($missing(id) OR $missing(employee_id) OR $missing(department_id))

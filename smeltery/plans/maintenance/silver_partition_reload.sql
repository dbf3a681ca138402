SELECT
    year_effective_date,
    month_effective_date,
    day_effective_date,
    count(*) AS row_count,
    sum(salary)::BIGINT AS total_salary,
    IF(year_effective_date >= 2025, 2, 1) AS load_number
FROM silver_salary_history
GROUP BY ALL

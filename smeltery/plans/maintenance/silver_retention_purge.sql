SELECT
    year_effective_date,
    month_effective_date,
    count(*) AS rows_before,
    count(*) FILTER (year_effective_date > 0 AND effective_date < '2018-07-16') AS rows_purged,
    rows_before - rows_purged AS rows_after
FROM silver_salary_history
GROUP BY year_effective_date, month_effective_date

SELECT id, education, $level(education) AS education_level FROM silver_employees

SELECT COLUMNS('(.+)') AS "departments_\1" FROM silver_departments

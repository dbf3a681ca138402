SELECT * FROM gold_department_analytics

SELECT region, department_id, department_name, total_positions FROM gold_department_analytics

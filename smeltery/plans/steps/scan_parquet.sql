SELECT * REPLACE ($date_text(effective_date) AS effective_date) FROM salary_history

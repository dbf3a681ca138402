SELECT * FROM quality_report WHERE datasource = 'employees.json'

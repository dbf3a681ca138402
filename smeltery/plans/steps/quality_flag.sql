SELECT * EXCLUDE (datasource) FROM quality_report WHERE datasource = 'tasks.json'

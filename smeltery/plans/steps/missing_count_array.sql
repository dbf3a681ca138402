SELECT "column", null_count, "count" FROM quality_report WHERE "column" = 'technologies'

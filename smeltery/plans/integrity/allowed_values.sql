SELECT table_name, column_name, unnest(labels) AS label
FROM (
    VALUES
        ('tasks', 'status', ['Open', 'In Progress', 'Blocked', 'In Review', 'Done']),
        ('projects', 'status', ['Planned', 'In Progress', 'On Hold', 'Cancelled', 'Completed']),
        ('tasks', 'priority', ['Low', 'Medium', 'High', 'Urgent']),
        ('projects', 'priority', ['Low', 'Medium', 'High', 'Urgent']),
        ('client_accounts', 'status', ['Active', 'On Trial', 'Paused', 'Left'])
) AS declared (table_name, column_name, labels)

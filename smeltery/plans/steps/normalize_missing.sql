SELECT $present(COLUMNS(*)) FROM tasks

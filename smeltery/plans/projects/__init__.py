"""Project delivery analytics: projects, tasks, costs and clients."""

"""Incremental updates and maintenance of stored tables without full rebuilds."""

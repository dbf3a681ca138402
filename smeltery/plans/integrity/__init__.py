"""Data quality checks for keys, referential integrity, types and value ranges."""

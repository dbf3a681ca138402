"""Storage I/O for export files, stored tables and scratch directories."""

"""Workforce composition and employee data quality by department."""

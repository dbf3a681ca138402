"""Payroll analytics based on the salary history."""

"""Builders for scalar Spark SQL expressions.

They take and return SQL strings for use with ``selectExpr``, ``where`` and ``expr``. Cleaning rules
apply to every column of wide tables, and a SQL string needs one JVM call per column, whereas the
equivalent ``Column`` tree needs dozens. Every expression works with ANSI mode on or off.
"""

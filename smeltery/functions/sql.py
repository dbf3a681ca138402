"""Helpers for quoting and composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float | date | None) -> str:
    """Render a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        # Escape ${name}, as Spark applies variable substitution even inside string literals.
        return "'" + escaped.replace("${", "$\\{") + "'"
    return str(value)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and their SQL types."""
    return ", ".join(f"{quote(name)} {sql_type}" for name, sql_type in columns.items())


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [F.expr(f"{expr} AS {quote(name)}") for name, expr in expressions.items()]


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate over the given strings; false if there are none."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with ``AND``; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, sorted by code point."""
    elements = ", ".join(
        f"IF({conditions[name]}, {literal(name)}, '')" for name in sorted(conditions)
    )
    return f"array_remove(array({elements or literal('')}), '')"


def array_of_structs(rows: Iterable[Mapping[str, str]]) -> str:
    """Build an array of structs for ``inline``, one per mapping of field names to expressions."""
    structs = (
        ", ".join(f"{literal(name)}, {expr}" for name, expr in row.items())
        for row in rows
    )
    return "array(" + ", ".join(f"named_struct({fields})" for fields in structs) + ")"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"

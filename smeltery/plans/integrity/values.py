"""Type and range validation for raw column values."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import DataFrame

from smeltery.company import (
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    PROJECTS,
    SALARY_HISTORY,
    TASKS,
)
from smeltery.functions.missing import is_missing
from smeltery.functions.parsing import (
    safe_cast,
    parse_known_date,
    number,
    readable_date,
)
from smeltery.functions.sql import literal, named_columns, quote, array_of_structs
from smeltery.operators.frames import aggregate_to_rows
from smeltery.rules import TableSpec

# Predicates that match invalid rows. A column in braces is parsed as a known date if the table spec
# declares it as a date, and as a number otherwise. Rows where a predicate is null are skipped.
VALUE_RULES = {
    DEPARTMENTS: {"department_budget": "{budget} <= 0"},
    EMPLOYEES: {
        "employee_salary": "{salary} <= 0",
        "performance_range": "{performance_score} NOT BETWEEN 0 AND 5",
        "review_order": "{next_review_date} < {last_review_date}",
    },
    SALARY_HISTORY: {"history_salary": "{salary} <= 0"},
    TASKS: {"task_dates": "{due_date} < {created_date}"},
    PROJECTS: {
        "project_dates": "{end_date} < {start_date}",
        "project_cost": "{actual_cost} < 0",
        "project_milestones": "{milestones_completed} > {total_milestones}",
    },
}

# String columns that should parse as a 'date', a 'number' or a 32-bit 'int'.
EXPECTED_TYPES = {
    DEPARTMENTS: {
        **dict.fromkeys(DEPARTMENTS.defaults.dates, "date"),
        **dict.fromkeys(DEPARTMENTS.defaults.floats, "number"),
        **dict.fromkeys(DEPARTMENTS.defaults.integers, "number"),
        "cost_center": "number",
    },
    CLIENTS: {
        **dict.fromkeys(CLIENTS.defaults.dates, "date"),
        **dict.fromkeys(CLIENTS.defaults.floats, "number"),
        **dict.fromkeys(CLIENTS.defaults.integers, "int"),
    },
    EMPLOYEES: dict.fromkeys(
        (EMPLOYEES.date_column, *EMPLOYEES.defaults.dates), "date"
    ),
    TASKS: dict.fromkeys(TASKS.defaults.dates, "date"),
}

_TYPE_PARSERS = {
    "date": readable_date,
    "number": number,
    "int": lambda expr: safe_cast(expr, "string", "int"),
}


def _get_rule_columns(rule: str) -> list[str]:
    return list(
        dict.fromkeys(name for _, name, _, _ in Formatter().parse(rule) if name)
    )


def _violation_condition(rule: str, raw_df: DataFrame, spec: TableSpec) -> str:
    dtypes = dict(raw_df.dtypes)

    def parse_column(name: str) -> str:
        column = quote(name)
        if name in (spec.date_column, *spec.defaults.dates):
            return parse_known_date(column, dtypes[name])
        if dtypes[name] == "string":
            return number(column)
        return f"IF({is_missing(column, dtypes[name])}, NULL, {column})"

    return rule.format(**{name: parse_column(name) for name in _get_rule_columns(rule)})


def count_violations(
    raw_df: DataFrame, spec: TableSpec, rules: Mapping[str, str]
) -> DataFrame:
    """Return the ``checked``, ``violations`` and ``skipped`` row counts for each rule."""
    flags_df = raw_df.select(
        *named_columns(
            **{
                name: _violation_condition(rule, raw_df, spec)
                for name, rule in rules.items()
            }
        )
    )
    row_exprs = (
        {
            "rule": literal(name),
            "checked": f"count({quote(name)})",
            "violations": f"count_if({quote(name)})",
            "skipped": f"count(*) - count({quote(name)})",
        }
        for name in rules
    )
    return aggregate_to_rows(flags_df, row_exprs)


def list_violations(
    raw_df: DataFrame, spec: TableSpec, rules: Mapping[str, str]
) -> DataFrame:
    """Return one row per violation with the ``rule``, row ``id`` and raw ``offending_values``."""

    def build_values_map(rule: str) -> str:
        entries = (
            f"{literal(name)}, string({quote(name)})"
            for name in _get_rule_columns(rule)
        )
        return f"map({', '.join(entries)})"

    conditions = {
        name: _violation_condition(rule, raw_df, spec) for name, rule in rules.items()
    }
    results_expr = array_of_structs(
        {
            "rule": literal(name),
            "id": "id",
            "offending_values": build_values_map(rule),
            "violated": conditions[name],
        }
        for name, rule in rules.items()
    )
    invalid_df = raw_df.filter(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    return (
        invalid_df.selectExpr(f"inline({results_expr})")
        .filter("violated")
        .drop("violated")
    )


def check_types(raw_df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Count the non-missing values that fail to parse in each string column, with an example."""
    missing_exprs = {name: is_missing(quote(name), "string") for name in expected_types}
    parsed_exprs = {
        name: _TYPE_PARSERS[type_name](quote(name))
        for name, type_name in expected_types.items()
    }
    unparseable_exprs = {
        f"_bad_{index}": f"IF(NOT {missing_exprs[name]} AND {parsed_exprs[name]} IS NULL, {quote(name)}, NULL)"
        for index, name in enumerate(expected_types)
    }
    row_exprs = (
        {
            "column_name": literal(name),
            "expected": literal(type_name),
            "present": f"count_if(NOT {missing_exprs[name]})",
            "unreadable": f"count({alias})",
            "example": f"min({alias})",
        }
        for alias, (name, type_name) in zip(
            unparseable_exprs, expected_types.items(), strict=True
        )
    )
    return aggregate_to_rows(
        raw_df.select("*", *named_columns(**unparseable_exprs)), row_exprs
    )

"""Optional validation rules: allowed values, referential integrity and year-zero sentinel dates."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.functions.missing import is_missing
from smeltery.functions.parsing import YEAR_ZERO, parse_known_date, readable_date
from smeltery.functions.sql import (
    literal,
    named_columns,
    names_where,
    is_in,
    quote,
    array_of_structs,
)
from smeltery.functions.text import normalize_label
from smeltery.operators.cleaning import conform, missing_conditions, to_silver
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import (
    find_hot_keys_for_lookups,
    select_distinct_keys,
    lookup,
)
from smeltery.rules import UNKNOWN, TableSpec

# Rejection reasons, in order of precedence.
REJECTION_REASONS = ("incomplete", "disallowed", "orphan")


def _suggested_value_expr(column: str, allowed_values: Sequence[str]) -> str:
    """Build SQL returning the allowed value that matches after normalization, or null if none."""
    cases = " ".join(
        f"WHEN {normalize_label(literal(value))} THEN {literal(value)}"
        for value in allowed_values
    )
    return (
        f"CASE {normalize_label(quote(column))} {cases} END"
        if cases
        else "string(NULL)"
    )


def _is_disallowed(column: str, spec: TableSpec) -> str:
    allowed_expr = is_in(quote(column), [*spec.allowed[column], UNKNOWN])
    return f"NOT ({allowed_expr} OR {is_missing(quote(column), 'string', spec.placeholders)})"


def _is_undated(df: DataFrame, spec: TableSpec) -> str:
    return f"{parse_known_date(quote(spec.date_column), dict(df.dtypes)[spec.date_column])} IS NULL"


def find_disallowed_values(silver_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the values outside each column's allowed set, with suggested corrections."""
    checks_expr = array_of_structs(
        {
            "column_name": literal(column),
            "value": quote(column),
            "suggestion": f"IF({_is_disallowed(column, spec)}, {_suggested_value_expr(column, allowed_values)}, NULL)",
            "offends": _is_disallowed(column, spec),
        }
        for column, allowed_values in spec.allowed.items()
    )
    return (
        silver_df.selectExpr("id", f"inline({checks_expr})")
        .filter("offends")
        .drop("offends")
    )


def validate_rows(
    raw_df: DataFrame, spec: TableSpec, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Annotate each raw row with its first rejection ``reason`` and the related ``failed_columns``.

    Both are null for valid rows, and the raw values are unchanged. ``parent_dfs`` maps the name of
    each referenced table to its stored rows. A missing foreign key is valid unless it is required.
    """
    if missing_parents := sorted(set(spec.references.values()) - parent_dfs.keys()):
        raise ValueError(
            f"{spec.name} refers to tables that were not given: {', '.join(missing_parents)}"
        )
    df = conform(raw_df.selectExpr("*", "struct(*) AS _raw"), spec)
    checked_columns = [*spec.required, *spec.allowed, *spec.references]
    missing_exprs = missing_conditions(df, checked_columns, spec.placeholders)
    parent_keys = {
        column: select_distinct_keys(parent_dfs[parent], column).selectExpr(
            "*", f"true AS {quote('_' + column)}"
        )
        for column, parent in spec.references.items()
    }
    for column, hot_keys in find_hot_keys_for_lookups(df, parent_keys).items():
        df = lookup(df, parent_keys[column], column, hot=hot_keys)
    failure_conditions = (
        {column: missing_exprs[column] for column in spec.required},
        {
            column: f"{_is_disallowed(column, spec)} AND {_suggested_value_expr(column, allowed_values)} IS NULL"
            for column, allowed_values in spec.allowed.items()
        },
        {
            column: f"{quote('_' + column)} IS NULL AND NOT {missing_exprs[column]}"
            for column in parent_keys
        },
    )
    failed_columns_by_reason = dict(
        zip(REJECTION_REASONS, map(names_where, failure_conditions), strict=True)
    )
    checked_df = df.select("_raw", *named_columns(**failed_columns_by_reason))
    reason_cases = " ".join(
        f"WHEN size({reason}) > 0 THEN '{reason}'" for reason in REJECTION_REASONS
    )
    column_cases = " ".join(
        f"WHEN size({reason}) > 0 THEN {reason}" for reason in REJECTION_REASONS
    )
    return checked_df.selectExpr(
        "_raw.*",
        f"CASE {reason_cases} END AS reason",
        f"CASE {column_cases} END AS failed_columns",
    )


def tally(validated_df: DataFrame, spec: TableSpec) -> dict[str, int]:
    """Count the rejected (per reason), accepted and corrected rows from :func:`validate_rows`."""
    conformed_df = conform(validated_df, spec)
    relabelled_expr = (
        " OR ".join(_is_disallowed(column, spec) for column in spec.allowed) or "false"
    )
    counts = named_columns(
        rows_in="count(*)",
        **{
            f"{reason}_rows": f"count_if(reason = '{reason}')"
            for reason in REJECTION_REASONS
        },
        rows_out="count_if(reason IS NULL)",
        relabelled_rows=f"count_if(reason IS NULL AND ({relabelled_expr}))",
        year_zero_rows=f"count_if(reason IS NULL AND {_is_year_zero(conformed_df, spec)})",
    )
    return conformed_df.agg(*counts).first().asDict()


def _is_year_zero(df: DataFrame, spec: TableSpec) -> str:
    if spec.year_zero_dates:
        return _is_undated(df, spec)
    column = spec.date_column
    missing_expr = missing_conditions(df, [column], spec.placeholders)[column]
    defaults_to_year_zero = (
        column in spec.defaults.dates and spec.defaults.missing_date == YEAR_ZERO
    )
    has_year_zero_expr = (
        f"year({readable_date(quote(column), dict(df.dtypes)[column])}) = 0"
    )
    return f"IF({missing_expr}, {defaults_to_year_zero}, {has_year_zero_expr})"


def clean_accepted_rows(
    validated_df: DataFrame, spec: TableSpec, as_of: datetime | None = None
) -> DataFrame:
    """Convert accepted rows to silver, standardizing labels and applying the year-zero date rule.

    When that rule replaces a date, the original value is preserved in ``raw_<date column>``.
    """
    accepted_df = conform(
        validated_df.filter("reason IS NULL").drop("reason", "failed_columns"), spec
    )
    corrections = {
        column: f"IF({_is_disallowed(column, spec)}, {_suggested_value_expr(column, allowed_values)}, {quote(column)})"
        for column, allowed_values in spec.allowed.items()
    }
    date_column = spec.date_column
    raw_date_column = f"raw_{spec.date_column}"
    if spec.year_zero_dates:
        undated_expr = _is_undated(accepted_df, spec)
        sentinel_expr = (
            f"CAST('{YEAR_ZERO}' AS {dict(accepted_df.dtypes)[date_column]})"
        )
        corrections[date_column] = (
            f"IF({undated_expr}, {sentinel_expr}, {quote(date_column)})"
        )
        corrections[raw_date_column] = (
            f"IF({undated_expr}, string({quote(date_column)}), NULL)"
        )
    spec_without_derived = replace(spec, derived={})
    return to_silver(
        with_expressions(accepted_df, **corrections),
        spec_without_derived,
        as_of=as_of,
        carry=[raw_date_column],
    )

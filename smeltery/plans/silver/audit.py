"""Audit the effects of cleaning on a source: dropped rows and imputed values."""

from pyspark.sql import DataFrame

from smeltery.functions.parsing import FLOAT_TYPES, INTEGER_TYPES, parse_known_date
from smeltery.functions.sql import (
    literal,
    named_columns,
    names_where,
    quote,
    array_of_structs,
)
from smeltery.operators.cleaning import (
    conform,
    meets_requirements,
    missing_conditions,
    normalize_missing,
    to_silver,
)
from smeltery.operators.frames import aggregate_to_rows, with_expressions
from smeltery.rules import TableSpec


def audit_stages(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count input rows, output rows and changed cells for each cleaning stage in a single scan."""
    conformed_df = conform(raw_df.selectExpr("*", "struct(*) AS _raw"), spec)
    missing_exprs = missing_conditions(
        conformed_df, [*raw_df.columns, *spec.derived], spec.placeholders
    )
    flags_df = conformed_df.select(
        "_raw",
        *named_columns(**missing_exprs, _kept=meets_requirements(conformed_df, spec)),
    )
    default_columns = {*spec.defaults.scalars, *spec.defaults.lists} - set(spec.dropped)
    null_count_exprs = (
        f"count_if({name} AND _raw.{name} IS NOT NULL)"
        for name in map(quote, raw_df.columns)
    )
    fill_count_exprs = (
        f"count_if({quote(name)} AND _kept)"
        for name in missing_exprs
        if name in default_columns
    )
    totals_df = flags_df.selectExpr(
        "count(*) AS raw_rows",
        "count_if(_kept) AS kept_rows",
        f"{' + '.join(null_count_exprs)} AS nulled",
        f"{' + '.join(fill_count_exprs) or '0L'} AS filled",
    )
    stages_expr = array_of_structs(
        {
            "stage": literal(stage),
            "rows_in": rows_in,
            "rows_out": rows_out,
            "rows_dropped": f"{rows_in} - {rows_out}",
            "cells_changed": cells_changed,
        }
        for stage, rows_in, rows_out, cells_changed in (
            ("normalize", "raw_rows", "raw_rows", "nulled"),
            ("require", "raw_rows", "kept_rows", "0L"),
            ("fill", "kept_rows", "kept_rows", "filled"),
        )
    )
    return totals_df.selectExpr(f"inline({stages_expr})")


def measure_fill_impact(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute the mean of each zero-filled numeric column with and without the imputed zeros."""
    conformed_df = conform(raw_df, spec)
    unfilled_df = normalize_missing(
        conformed_df.filter(meets_requirements(conformed_df, spec)), spec.placeholders
    )
    zero_filled_columns = {*spec.defaults.floats, *spec.defaults.integers} - set(
        spec.dropped
    )
    value_exprs = {
        name: f"double({quote(name)})"
        for name, sql_type in unfilled_df.dtypes
        if name in zero_filled_columns and sql_type in (*INTEGER_TYPES, *FLOAT_TYPES)
    }
    column_stats = (
        {
            "column_name": literal(name),
            "row_count": "count(*)",
            "filled": f"count(*) - count({value})",
            "mean_with_fill": f"try_divide(coalesce(sum({value}), 0), count(*))",
            "mean_known": f"try_divide(sum({value}), count({value}))",
            "min_known": f"min({value})",
            "max_known": f"max({value})",
        }
        for name, value in value_exprs.items()
    )
    return aggregate_to_rows(unfilled_df, column_stats)


def get_rejected_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the raw rows dropped by cleaning, unchanged, with their required ``missing_columns``."""
    conformed_df = conform(raw_df.selectExpr("*", "struct(*) AS _raw"), spec)
    missing_columns_expr = names_where(
        missing_conditions(conformed_df, spec.required, spec.placeholders)
    )
    rejected_df = conformed_df.filter(f"NOT {meets_requirements(conformed_df, spec)}")
    return rejected_df.selectExpr(
        "_raw.*", f"{missing_columns_expr} AS missing_columns"
    )


def to_silver_with_dates_quarantined(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build silver rows, filling both unparseable and missing partition dates with the default.

    This avoids null partitions. ``date_state`` marks the date as 'valid', 'missing' or 'invalid',
    and ``raw_<date column>`` preserves the original value for later repair.
    """
    date_column = spec.date_column
    raw_date_column = f"raw_{spec.date_column}"
    sql_type = dict(raw_df.dtypes)[date_column]
    date_expr = parse_known_date(quote(date_column), sql_type)
    missing_expr = missing_conditions(raw_df, [date_column], spec.placeholders)[
        date_column
    ]
    flagged_df = with_expressions(
        raw_df,
        **{
            date_column: f"CAST({date_expr} AS {sql_type})",
            raw_date_column: quote(date_column),
        },
        date_state=f"CASE WHEN {missing_expr} THEN 'missing' WHEN {date_expr} IS NULL THEN 'invalid' "
        "ELSE 'valid' END",
    )
    return to_silver(flagged_df, spec, carry=[raw_date_column, "date_state"])

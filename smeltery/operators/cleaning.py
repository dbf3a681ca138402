"""Raw-to-silver transformations. All are row-level and support both batch and streaming."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.functions.missing import PLACEHOLDERS, is_missing
from smeltery.functions.parsing import (
    FLOAT_TYPES,
    safe_cast,
    readable_date,
    remove_blank_elements,
)
from smeltery.functions.sql import all_of, literal, quote
from smeltery.operators.frames import with_expressions
from smeltery.rules import GRAINS, MISSING_LIST_DEFAULT, Defaults, TableSpec


def _get_column_types(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    column_types, columns = dict(df.dtypes), list(columns)
    missing_columns = [name for name in columns if name not in column_types]
    if missing_columns:
        raise ValueError(
            f"the rules name columns that the table lacks: {', '.join(missing_columns)}"
        )
    return {name: column_types[name] for name in columns}


def missing_conditions(
    df: DataFrame, columns: Iterable[str], placeholders: Sequence[str] = PLACEHOLDERS
) -> dict[str, str]:
    """Map each column to a SQL predicate that is true when its value is missing."""
    return {
        name: is_missing(quote(name), sql_type, placeholders)
        for name, sql_type in _get_column_types(df, columns).items()
    }


def all_present(
    df: DataFrame, columns: Iterable[str], placeholders: Sequence[str] = PLACEHOLDERS
) -> str:
    """Return a SQL predicate that is true when none of the columns has a missing value."""
    return all_of(
        f"NOT {condition}"
        for condition in missing_conditions(df, columns, placeholders).values()
    )


def meets_requirements(df: DataFrame, spec: TableSpec) -> str:
    """Return a SQL predicate that is true when all required columns are populated."""
    return all_present(df, spec.required, spec.placeholders)


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their target types, with null on failure. Columns not in ``df`` are skipped."""
    cast_exprs = {
        name: safe_cast(quote(name), sql_type, target_types[name])
        for name, sql_type in df.dtypes
        if target_types.get(name, sql_type) != sql_type
    }
    return with_expressions(df, **cast_exprs)


def normalize_missing(
    df: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDERS,
    *,
    skip: Collection[str] = (),
) -> DataFrame:
    """Replace placeholders, space-only strings and NaN with null. Other values are not trimmed."""
    nullify_exprs = {
        name: f"IF({is_missing(quote(name), sql_type, placeholders)}, NULL, {quote(name)})"
        for name, sql_type in df.dtypes
        if sql_type in ("string", *FLOAT_TYPES) and name not in skip
    }
    return with_expressions(df, **nullify_exprs)


def drop_incomplete_rows(
    df: DataFrame, columns: Iterable[str], placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Drop rows with a missing value in any of the columns."""
    return df.filter(all_present(df, columns, placeholders))


def clean_lists(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Remove blank elements from array columns and replace null arrays with empty ones.

    String-encoded lists only have nulls filled and are not parsed. Columns not in ``df`` are skipped.
    """
    cleaned_exprs = {}
    for name, sql_type in df.dtypes:
        if name in columns and sql_type.startswith("array"):
            cleaned_exprs[name] = (
                f"coalesce({remove_blank_elements(quote(name))}, array())"
            )
        elif name in columns:
            cleaned_exprs[name] = (
                f"coalesce({quote(name)}, {literal(MISSING_LIST_DEFAULT)})"
            )
    return with_expressions(df, **cleaned_exprs)


def fill_defaults(df: DataFrame, defaults: Defaults) -> DataFrame:
    """Replace nulls and NaN with defaults cast to each column's type. Raise if a column is absent."""
    column_types = _get_column_types(df, [*defaults.scalars, *defaults.lists])
    fill_exprs = {}
    for name, default in defaults.scalars.items():
        value = (
            f"nanvl({quote(name)}, NULL)"
            if column_types[name] in FLOAT_TYPES
            else quote(name)
        )
        fill_exprs[name] = (
            f"coalesce({value}, try_cast({literal(default)} AS {column_types[name]}))"
        )
    return clean_lists(with_expressions(df, **fill_exprs), defaults.lists)


def add_processing_timestamp(
    df: DataFrame, column: str = "received_at", as_of: datetime | None = None
) -> DataFrame:
    """Add the processing time, or ``as_of`` for a reproducible run."""
    return with_expressions(
        df, **{column: literal(as_of) if as_of else "current_timestamp()"}
    )


def add_date_parts(
    df: DataFrame, column: str, output_columns: Sequence[str]
) -> DataFrame:
    """Add a date's year, month and day as ``output_columns``; null if the date is invalid."""
    date_expr = readable_date(quote(column), _get_column_types(df, [column])[column])
    part_exprs = {
        name: f"{grain}({date_expr})"
        for name, grain in zip(output_columns, GRAINS, strict=True)
    }
    return with_expressions(df, **part_exprs)


def conform(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add derived columns and cast to the silver column types."""
    return cast_columns(with_expressions(raw_df, **spec.derived), spec.silver_types)


def to_silver(
    raw_df: DataFrame,
    spec: TableSpec,
    *,
    as_of: datetime | None = None,
    carry: Collection[str] = (),
    mark: str | None = None,
) -> DataFrame:
    """Apply a table's cleaning rules to its raw rows.

    Args:
        raw_df: The source rows.
        spec: The table's cleaning rules.
        as_of: The value of ``received_at``. Defaults to the processing time.
        carry: Additional columns of ``raw_df`` to pass through unchanged.
        mark: If set, keep rows that are missing a required value and add a boolean column with
            this name that is true for complete rows.
    """
    df = conform(raw_df, spec)
    if mark:
        df = with_expressions(df, **{mark: meets_requirements(df, spec)})
    else:
        df = drop_incomplete_rows(df, spec.required, spec.placeholders)
    df = normalize_missing(
        df, spec.placeholders, skip={*spec.required, *spec.dropped, *carry}
    )
    df = add_processing_timestamp(fill_defaults(df, spec.defaults), as_of=as_of)
    return add_date_parts(df, spec.date_column, spec.date_parts).drop(*spec.dropped)

"""DataFrame reshaping helpers used throughout the library."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from smeltery.functions.sql import literal, named_columns, quote, array_of_structs


def with_expressions(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Like ``withColumns`` for SQL strings: replace existing columns in position, append new ones."""
    if not expressions:
        return df
    columns = {name: quote(name) for name in df.columns}
    columns.update(
        {name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*columns.values())


def prepend_literal_columns(df: DataFrame, /, **literals: str) -> DataFrame:
    """Add constant string columns before the existing columns."""
    return df.selectExpr(
        *(f"{literal(value)} AS {quote(name)}" for name, value in literals.items()), "*"
    )


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name to avoid ambiguous references in a join."""
    return df.toDF(*(prefix + name for name in df.columns))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute multiple rows of aggregates per group in one scan.

    Each mapping defines one output row's columns as aggregate expressions. The data is aggregated
    in wide format and only the result is unpivoted, so the input rows are never exploded.
    """
    wide_df = df.groupBy(*group_by).agg(
        *named_columns(_rows=array_of_structs(row_exprs))
    )
    return wide_df.selectExpr(*group_by, "inline(_rows)")

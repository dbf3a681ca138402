"""Helpers for deriving compact document keys and joining results back to the full rows."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from smeltery.functions.sql import all_of, named_columns
from smeltery.operators.frames import unique_column_name

# The hash distinguishes rows with null or duplicate ids; the id avoids skew from duplicate texts.
KEY = {"doc_id": "doc_id", "text_hash": "xxhash64(text)"}


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Select the ``KEY`` columns and ``text``."""
    return docs.select(*named_columns(**KEY), "text")


def ascii_lower(column: str) -> str:
    """Return a SQL expression that lowercases A-Z and leaves all other characters unchanged."""
    return f"""IF(
        octet_length({column}) = length({column}),
        lower({column}),
        translate({column}, '{ascii_uppercase}', '{ascii_lowercase}')
    )"""


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unique_column_name("fields", df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(
    df: DataFrame,
    results: DataFrame,
    build_columns: Callable[[str], Mapping[str, str]],
    key: Mapping[str, str] = KEY,
) -> DataFrame:
    """Left join ``results``, which must have at most one match per row, and add derived columns.

    ``key`` maps the join key columns of ``results`` to expressions over ``df``. ``build_columns``
    receives the name of a struct column holding the matched result (null if unmatched) and returns
    the SQL expressions for the new columns.
    """
    joined, result_col = _join_as_struct(df, results, key, "left")
    columns = {name: expr(sql) for name, sql in build_columns(result_col).items()}
    return joined.withColumns(columns).drop(result_col)


def semi_join_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents that match ``keys`` on the ``KEY`` columns or on ``doc_id`` alone."""
    return _join_as_struct(
        docs, keys, {name: KEY[name] for name in keys.columns}, "left_semi"
    )[0]


def anti_join_docs(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents that match ``keys`` on the ``KEY`` columns or on ``doc_id`` alone."""
    return _join_as_struct(
        docs, keys, {name: KEY[name] for name in keys.columns}, "left_anti"
    )[0]


def _join_as_struct(
    left: DataFrame, right: DataFrame, key: Mapping[str, str], how: str
) -> tuple[DataFrame, str]:
    struct_col = unique_column_name("found", left)
    join_condition = all_of(
        f"({sql}) <=> {struct_col}.{name}" for name, sql in key.items()
    )
    return (
        left.join(
            right.select(F.struct("*").alias(struct_col)), expr(join_condition), how
        ),
        struct_col,
    )

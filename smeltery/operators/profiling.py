"""Column profiling for any table. Each profile scans once and shuffles only aggregates."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from smeltery.functions.measures import DEFAULT_THRESHOLDS, Thresholds, percent
from smeltery.functions.missing import (
    PLACEHOLDERS,
    is_missing_or_empty,
    is_missing,
    resembles_placeholder,
)
from smeltery.functions.sql import literal, named_columns, names_where, quote
from smeltery.operators.cleaning import missing_conditions
from smeltery.operators.frames import aggregate_to_rows, with_expressions


def _missing_or_empty_conditions(
    df: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS
) -> dict[str, str]:
    return {
        name: is_missing_or_empty(quote(name), sql_type, placeholders)
        for name, sql_type in df.dtypes
    }


def count_missing_values(
    df: DataFrame,
    group_by: Sequence[str] = (),
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Count missing values (``null_count``) and rows (``count``) per group and ``column``."""
    row_exprs = (
        {
            "column": literal(name),
            "null_count": f"count_if({condition})",
            "count": "count(*)",
        }
        for name, condition in _missing_or_empty_conditions(df, placeholders).items()
        if name not in group_by
    )
    return aggregate_to_rows(df, row_exprs, group_by)


def flag_missing_rates(
    counts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``null_percentage``, rounded half to even, and a ``flag`` based on the unrounded rate."""
    missing_pct = f"coalesce({percent('null_count', '`count`')}, 0)"
    return with_expressions(
        counts,
        null_percentage=f"bround({missing_pct}, 2)",
        flag=thresholds.flag(missing_pct),
    )


def profile_missing_values(
    df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build a missing-value report for a table or stream, with one flagged row per column."""
    return flag_missing_rates(count_missing_values(df), thresholds)


def flag_row_completeness(
    df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add each row's ``missing_columns``, ``missing_count`` and a ``flag`` for its missing rate."""
    with_missing = with_expressions(
        df, missing_columns=names_where(_missing_or_empty_conditions(df))
    )
    missing_pct = percent("size(missing_columns)", str(len(df.columns)))
    return with_expressions(
        with_missing,
        missing_count="size(missing_columns)",
        flag=thresholds.flag(missing_pct),
    )


def gap_spellings(df: DataFrame) -> DataFrame:
    """Count placeholder-like strings and flag whether cleaning and profiling detect each one."""
    string_columns = [
        quote(name) for name, sql_type in df.dtypes if sql_type == "string"
    ]
    counts = (
        df.unpivot([], string_columns, "column_name", "value")
        .filter(resembles_placeholder("value"))
        .groupBy("column_name", "value")
        .agg(*named_columns(row_count="count(*)"))
    )
    return with_expressions(
        counts,
        cleaned=is_missing("value", "string"),
        profiled=is_missing_or_empty("value", "string"),
    )


def gap_overlaps(df: DataFrame) -> DataFrame:
    """Return the row count and Jaccard similarity for each pair of columns missing together.

    Rows are first counted by their set of missing columns, so only distinct sets are expanded into
    pairs. Each column is also paired with itself, which gives its own count without a second scan.
    """
    conditions = _missing_or_empty_conditions(df)
    flags = {name: f"_gap_{index}" for index, name in enumerate(conditions)}
    patterns = df.groupBy(
        *named_columns(
            **{flags[name]: condition for name, condition in conditions.items()}
        )
    ).count()
    missing_columns = names_where(flags)
    # Exploding the column instead of its expression would make Spark infer a filter over all flags,
    # from which it derives a number of constraints that is exponential in the table's width.
    pairs = (
        patterns.selectExpr(
            "count",
            f"{missing_columns} AS gaps",
            f"posexplode({missing_columns}) AS (place, column_a)",
        )
        .selectExpr(
            "count",
            "column_a",
            "explode(slice(gaps, place + 1, size(gaps))) AS column_b",
        )
        .groupBy("column_a", "column_b")
        .agg(*named_columns(missing_both="sum(count)"))
    )
    pair_counts = pairs.selectExpr(
        "column_a",
        "column_b",
        "max(missing_both) OVER (PARTITION BY column_a) AS missing_a",
        "max(missing_both) OVER (PARTITION BY column_b) AS missing_b",
        "missing_both",
    )
    return with_expressions(
        pair_counts.filter("column_a != column_b"),
        overlap="missing_both / (missing_a + missing_b - missing_both)",
    )


def estimate_distinct(df: DataFrame, precision: int = 14) -> DataFrame:
    """Count non-missing values (``present``) and estimate cardinality for each non-array column.

    Each column uses a HyperLogLog sketch with ``2**precision`` buckets. A precision of 14 gives a
    relative error of about 0.8 percent.
    """
    columns = [name for name, sql_type in df.dtypes if not sql_type.startswith("array")]
    hashes = {
        name: f"IF({missing}, NULL, xxhash64({quote(name)}))"
        for name, missing in missing_conditions(df, columns).items()
    }
    row_exprs = (
        {
            "column_name": literal(name),
            "present": f"count({quote(name)})",
            "sketch": f"hll_sketch_agg({quote(name)}, {precision:d})",
        }
        for name in columns
    )
    return aggregate_to_rows(df.select(*named_columns(**hashes)), row_exprs).selectExpr(
        "column_name",
        "present",
        "least(hll_sketch_estimate(sketch), present) AS distinct_estimate",
    )


def find_frequent_values(
    df: DataFrame, columns: Iterable[str], share: float = 0.01
) -> DataFrame:
    """Return values making up at least ``share`` of a column's non-missing values, with counts.

    A fixed-size frequent-items sketch avoids shuffling all keys. Its error is below a tenth of
    ``share``, so a cutoff of ``0.75 * share`` includes every frequent value and excludes any value
    below half of ``share``.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(40 / share)
    sketches = aggregate_to_rows(
        df,
        (
            {
                "column_name": literal(name),
                "present": f"count_if(NOT {missing})",
                "top": f"approx_top_k(IF({missing}, NULL, string({quote(name)})), "
                f"{top_k}, {max_items_tracked})",
            }
            for name, missing in missing_conditions(df, columns).items()
        ),
    )
    values = sketches.selectExpr(
        "column_name", "inline(top) AS (value, count_estimate)", "present"
    )
    return values.filter(
        f"value IS NOT NULL AND count_estimate >= {literal(0.75 * share)} * present"
    )

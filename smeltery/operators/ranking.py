"""Exact ranks, quantiles and top-k rows, without sorting a table or group in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from smeltery.functions.sql import named_columns, quote, array_of_structs
from smeltery.operators.joins import lookup
from smeltery.sources.workspace import materialize


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Partial aggregation lets every task reduce a hot key to one row before the shuffle.
    """
    value_columns = ", ".join(quote(name) for name in df.columns if name not in keys)
    max_row_expr = (
        f"max_by(struct({value_columns}), struct({', '.join(map(quote, order_by))}))"
    )
    max_rows = df.groupBy(*map(quote, keys)).agg(*named_columns(_best=max_row_expr))
    return max_rows.selectExpr(
        *(
            quote(name) if name in keys else f"_best.{quote(name)}"
            for name in df.columns
        )
    )


def top_k_per_group(
    df: DataFrame, group_by: str, order_by: str, k: int, rank_column: str
) -> DataFrame:
    """Return each group's top ``k`` rows by SQL ``order_by``, numbered from 1 in ``rank_column``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {quote(group_by)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number} AS {quote(rank_column)}").filter(
        f"{quote(rank_column)} <= {k:d}"
    )


def _with_cumulative_counts(
    counts: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each group's preceding (``_below``) and ``_total`` row counts to value counts ``_rows``.

    Values are range-partitioned evenly and each partition is summed independently, so only one
    subtotal per partition passes through the group-wide window. Range boundaries are sampled, so
    the partitions are materialized to keep them consistent across both branches of the plan.
    """
    group_sql = ", ".join(map(quote, group_by))
    order_sql = ", ".join(map(quote, order_by))
    partitioned = counts.repartitionByRange(*map(quote, [*group_by, *order_by]))
    with_range_id = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS _range"), "ranges"
    )
    offsets = (
        with_range_id.groupBy(*map(quote, group_by), "_range")
        .agg(*named_columns(_size="sum(_rows)"))
        .selectExpr(
            *map(quote, group_by),
            "_range",
            f"sum(_size) OVER (PARTITION BY {group_sql} ORDER BY _range) - _size AS _offset",
            f"sum(_size) OVER (PARTITION BY {group_sql}) AS _total",
        )
    )
    window = f"PARTITION BY {group_sql}, _range ORDER BY {order_sql} ROWS UNBOUNDED PRECEDING"
    return lookup(with_range_id, offsets, [*group_by, "_range"], "inner").selectExpr(
        "*", f"_offset + sum(_rows) OVER ({window}) - _rows AS _below"
    )


def with_ranks(df: DataFrame, /, **measures: str) -> DataFrame:
    """Add a descending rank for each ``rank_column=source_column`` keyword argument.

    A rank is 1 plus the number of rows with a greater value, so ties share a rank. Nulls get a null
    rank and do not affect other ranks. ``df`` is read twice.
    """
    columns = list(dict.fromkeys(measures.values()))
    quoted = list(map(quote, columns))
    counts = (
        df.groupingSets([[name] for name in quoted], *quoted)
        .agg(*named_columns(_measure="grouping_id()", _rows="count(*)"))
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in quoted))
    )
    ranks = _with_cumulative_counts(counts, ["_measure"], columns).selectExpr(
        *quoted, "1 + _total - _below - _rows AS _rank"
    )
    if len(measures) == 1:
        return lookup(df, ranks.withColumnRenamed("_rank", *measures), columns)
    # Emit one join key per column, nulling the others as in ``ranks``, so a single join suffices.
    join_keys = array_of_structs(
        {name: quote(name) if name == column else "NULL" for name in columns}
        for column in columns
    )
    row_counts = (
        df.selectExpr("struct(*) AS _row")
        .groupBy("_row")
        .agg(*named_columns(_copies="count(*)"))
    )
    with_measures = row_counts.select(
        "_row", "_copies", *(f"_row.{name}" for name in quoted)
    )
    joined = lookup(
        with_measures.selectExpr("_row", "_copies", f"inline({join_keys})"),
        ranks,
        columns,
    )
    rank_exprs = {
        rank_column: f"max(_rank) FILTER (WHERE {quote(column)} IS NOT NULL)"
        for rank_column, column in measures.items()
    }
    ranked = joined.groupBy("_row", "_copies").agg(*named_columns(**rank_exprs))
    with_duplicates = ranked.selectExpr("*", "explode(sequence(1, _copies))")
    return with_duplicates.select("_row.*", *map(quote, measures))


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each named quantile ``0 < q <= 1`` per group using the nearest-rank method.

    The result is the value at position ``ceil(q * n)`` of the group's ``n`` sorted non-null values.
    """
    value = quote(column)
    counts = (
        df.filter(f"{value} IS NOT NULL")
        .groupBy(*map(quote, group_by), value)
        .agg(*named_columns(_rows="count(*)"))
    )
    quantile_exprs = {
        name: f"max(IF(_below * {q.denominator} < _total * {q.numerator}, {value}, NULL))"
        for name, q in quantiles.items()
    }
    return (
        _with_cumulative_counts(counts, group_by, [column])
        .groupBy(*map(quote, group_by))
        .agg(*named_columns(**quantile_exprs))
    )

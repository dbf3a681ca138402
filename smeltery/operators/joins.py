"""Skew-aware joins that stay parallel when one join key accounts for many of the rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from smeltery.functions.sql import all_of, quote
from smeltery.operators.frames import unique_column_name

# Maps each hot key's hash to the number of salt buckets to spread its rows across.
HotKeys = Mapping[int, int]

# Size limit for broadcasts initiated by this library.
BROADCAST_BYTES = 32 << 20

# Spark's limit on the number of items that approx_top_k can track.
_MAX_SKETCH_SIZE = 1_000_000

# Maximum Bloom filter blocks. At one row of two longs each, they fit within BROADCAST_BYTES.
_SIEVE_CELLS = 1 << 19
_BLOOM_BITS_PER_KEY = 3


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _key_hash(on: str | Sequence[str]) -> str:
    # Cast to string so equal keys get the same hash even if one side uses a wider type.
    return f"xxhash64({', '.join(f'string({quote(key)})' for key in _as_list(on))})"


def find_hot_keys(rows: DataFrame, on: str | Sequence[str]) -> HotKeys:
    """Find string, integer or date keys with more rows than an average shuffle partition.

    Scans the key columns once, using a sketch whose size scales with the partition count.
    """
    return find_hot_keys_batch(rows, [on])[0]


def find_hot_keys_batch(
    rows: DataFrame, join_keys: Sequence[str | Sequence[str]]
) -> list[HotKeys]:
    """Like :func:`find_hot_keys`, for several join keys of one table in a single scan."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # There are always fewer hot keys than partitions, so the top-k result includes all of them.
    sketch_size = min(max(10_000, 20 * num_partitions), _MAX_SKETCH_SIZE)
    sketch_exprs = (
        f"approx_top_k({_key_hash(on)}, {min(num_partitions, sketch_size)}, {sketch_size})"
        for on in join_keys
    )
    total_rows, *top_k_results = rows.selectExpr("count(*)", *sketch_exprs).first()
    # Small salt buckets keep the load balanced when two of them hash to the same partition.
    return [
        {
            key: math.ceil(4 * count * num_partitions / total_rows)
            for key, count in top_keys
            if count * num_partitions > total_rows
        }
        for top_keys in top_k_results
    ]


def broadcast_if_small(table: DataFrame, row_size_expr: str | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size is at most ``BROADCAST_BYTES``.

    A larger table is returned unchanged and uses a shuffle join. ``row_size_expr`` is SQL for one
    row's in-memory size in bytes, and is only needed for tables with nested columns.
    """
    if row_size_expr is None:
        variable_width_columns = (
            name for name, sql_type in table.dtypes if sql_type in ("string", "binary")
        )
        size_exprs = (
            f"coalesce(octet_length({quote(name)}), 0)"
            for name in variable_width_columns
        )
        row_size_expr = " + ".join([f"{32 + 8 * len(table.columns)}L", *size_exprs])
    total_bytes = table.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]
    return broadcast(table) if total_bytes <= BROADCAST_BYTES else table


def will_broadcast(table: DataFrame) -> bool:
    """Predict from the query plan, without reading data, whether a join would broadcast the table."""
    execution = table._jdf.queryExecution()
    if execution.analyzed().nodeName() == "ResolvedHint":
        return "broadcast" in execution.analyzed().hints().toString()
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(execution.optimizedPlan().stats().sizeInBytes())) <= threshold


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``table``, plus some false positives, without shuffling ``rows``.

    Use before a selective join where ``table`` is too large to broadcast. Each key sets a few bits
    in one 64-bit block, as in a blocked Bloom filter (Putze et al., 2007), and only the blocks are
    broadcast. The block count is fixed, so more keys only raise the false positive rate: about 5%
    at five million keys. Key matching is null-safe.
    """
    key_hash = _key_hash(on)
    block_index = f"shiftrightunsigned({key_hash}, 32) % {_SIEVE_CELLS}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    block_column, bits_column = (
        unique_column_name(name, rows, table) for name in ("_cell", "_bits")
    )
    bloom_filter = table.groupBy(expr(block_index).alias(block_column)).agg(
        bit_or(expr(bitmask)).alias(bits_column)
    )
    might_contain = (
        f"{block_index} = {block_column} AND (({bitmask}) & ~{bits_column}) = 0"
    )
    return rows.join(broadcast(bloom_filter), expr(might_contain), "left_semi")


def find_hot_keys_for_lookups(
    rows: DataFrame, lookup_tables: Mapping[str, DataFrame]
) -> dict[str, HotKeys]:
    """Find the hot keys to salt when joining each column to its lookup table.

    All columns share one scan of ``rows``. Broadcast joins need no salting, so they need no scan.
    """
    shuffle_columns = [
        column for column, table in lookup_tables.items() if not will_broadcast(table)
    ]
    hot_keys = find_hot_keys_batch(rows, shuffle_columns) if shuffle_columns else []
    return dict.fromkeys(lookup_tables, {}) | dict(
        zip(shuffle_columns, hot_keys, strict=True)
    )


def skewed_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`lookup`, detecting and salting hot keys unless ``table`` will be broadcast."""
    return lookup(
        rows, table, on, how, None if will_broadcast(table) else find_hot_keys(rows, on)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one or a few rows per key.

    ``table`` is broadcast only if Spark or :func:`broadcast_if_small` finds it small enough.
    Otherwise adaptive query execution (AQE) splits a hot key across tasks. This requires that both
    inputs come directly from a shuffle that no later step reuses, which is not the case in a plain
    join to an aggregate on the same key. Null-safe equality hashes differently from a grouping, so
    it gives the join its own shuffles. It also means that null keys match each other.

    AQE detects skew by compressed size, so many identical rows can go unnoticed. If ``rows`` may
    contain duplicates, pass the result of :func:`find_hot_keys` as ``hot``. Rows with a hot key are
    salted by input partition ID, which is stable across task retries, and only the matching lookup
    rows are replicated. ``hot`` affects how the work is distributed, never the result.
    """
    join_keys = _as_list(on)
    if hot:
        map_entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in hot.items()
        )
        # Map lookups are linear scans, so rule out other keys with a hash set check first.
        is_hot = f"{_key_hash(join_keys)} IN ({', '.join(f'{key}L' for key in hot)})"
        num_buckets = f"IF({is_hot}, map({map_entries})[{_key_hash(join_keys)}], 1)"
        salt_column = unique_column_name("_salt", rows, table)
        salted_df = rows.selectExpr(
            "*", f"spark_partition_id() % {num_buckets} AS {salt_column}"
        )
        replicated_df = table.selectExpr(
            "*", f"explode(sequence(0, {num_buckets} - 1)) AS {salt_column}"
        )
        return lookup(salted_df, replicated_df, [*join_keys, salt_column], how).drop(
            salt_column
        )
    key_aliases = {
        key: unique_column_name(f"_lookup_{key}", rows, table) for key in join_keys
    }
    join_condition = all_of(
        f"{quote(key)} <=> {quote(alias)}" for key, alias in key_aliases.items()
    )
    joined_df = rows.join(
        table.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def select_distinct_keys(parent: DataFrame, name: str, key: str = "id") -> DataFrame:
    """Return the distinct non-null keys of ``parent``, aliased as ``name``."""
    return parent.selectExpr(f"{quote(key)} AS {quote(name)}").dropna().distinct()


def filter_by_parent(
    child: DataFrame, column: str, parent: DataFrame, key: str = "id"
) -> DataFrame:
    """Keep rows whose foreign key ``column`` is in ``parent``. Duplicate parents cause no fan-out."""
    return lookup(child, select_distinct_keys(parent, column, key), column, "left_semi")


def split_by_parent(
    child: DataFrame, column: str, parent: DataFrame, key: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``child`` into rows whose foreign key ``column`` is in ``parent``, and orphan rows."""
    parent_keys = select_distinct_keys(parent, column, key)
    hot_keys = find_hot_keys_for_lookups(child, {column: parent_keys})[column]
    valid_df = lookup(child, parent_keys, column, "left_semi", hot_keys)
    return valid_df, lookup(child, parent_keys, column, "left_anti", hot_keys)


def flag_has_parent(
    child: DataFrame, column: str, parent: DataFrame, flag: str, key: str = "id"
) -> DataFrame:
    """Add a boolean ``flag`` column that is true if the foreign key ``column`` is in ``parent``."""
    parent_keys = select_distinct_keys(parent, column, key).selectExpr(
        "*", f"true AS {quote(flag)}"
    )
    return lookup(child, parent_keys, column).fillna({flag: False})


def as_of_join(
    rows: DataFrame, history: DataFrame, key: str, day: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest history record for its key on or before its ``day``.

    ``history`` has at most one row per key and ``valid_from`` date. Rows with no matching record or
    a null date get nulls. Only a key's distinct dates are unioned with its history, so the work per
    key is bounded by the number of dates rather than the number of rows.
    """
    value_columns = ", ".join(
        quote(name) for name in history.columns if name not in (key, valid_from)
    )
    changes = history.selectExpr(
        quote(key),
        f"{quote(valid_from)} AS {quote(day)}",
        f"struct({value_columns}) AS _change",
    )
    lookup_dates = rows.select(quote(key), quote(day)).distinct()
    timeline = changes.unionByName(lookup_dates, allowMissingColumns=True).dropna(
        subset=[key, day]
    )
    forward_filled_df = timeline.selectExpr(
        "*",
        f"""last(_change) IGNORE NULLS OVER (
            PARTITION BY {quote(key)} ORDER BY {quote(day)}, _change IS NULL
            ROWS UNBOUNDED PRECEDING
        ) AS _in_force""",
    )
    as_of_values = forward_filled_df.filter("_change IS NULL").selectExpr(
        quote(key), quote(day), "_in_force.*"
    )
    return skewed_lookup(rows, as_of_values, [key, day])

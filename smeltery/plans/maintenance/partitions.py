"""Read, reload, expire and compact the date partitions of a silver table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from smeltery.functions.sql import all_of, literal, named_columns, quote
from smeltery.operators.cleaning import to_silver
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import lookup
from smeltery.operators.merging import replace_where
from smeltery.rules import TableSpec
from smeltery.sources import folders
from smeltery.sources.tables import RowCounts, StoredTable
from smeltery.sources.workspace import Workspace

TARGET_FILE_BYTES = 128 * 1024 * 1024


def date_range_predicate(spec: TableSpec, first: date | None, last: date | None) -> str:
    """Build a predicate for silver rows in an inclusive date range; either bound may be None.

    It filters on the year and month as well as the day, so partition pruning works at every grain.
    """
    year, month, day = map(quote, spec.date_parts)
    grain_formats = {year: "%Y", f"{year} * 100 + {month}": "%Y%m"}
    grain_formats[f"{year} * 10000 + {month} * 100 + {day}"] = "%Y%m%d"
    return all_of(
        f"{grain_expr} {comparison} {bound:{date_format}}"
        for comparison, bound in ((">=", first), ("<=", last))
        for grain_expr, date_format in grain_formats.items()
        if bound
    )


def overwrite_date_range(
    table: StoredTable,
    spec: TableSpec,
    raw: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Overwrite a date range of the table with the cleaned raw rows in that range.

    Partitions outside the range are not rewritten. Repeated or overlapping loads create no
    duplicates. Rows without a known date belong to the load that has no ``first`` bound.
    """
    in_range = f"coalesce({date_range_predicate(spec, first, last)}, {first is None})"
    silver_df = to_silver(_prefilter_date_range(raw, spec, first, last), spec).filter(
        in_range
    )
    table.recover()
    if table.is_complete():
        replace_where(table, in_range, silver_df)
    else:
        table.write(silver_df, spec.partition_columns())


def _prefilter_date_range(
    raw: DataFrame, spec: TableSpec, first: date | None, last: date | None
) -> DataFrame:
    """Filter a date-typed column before cleaning fills nulls, so the scan can skip row groups."""
    if (
        dict(raw.dtypes).get(spec.date_column) != "date"
        or spec.date_column in spec.derived
    ):
        return raw
    column = quote(spec.date_column)
    in_range = all_of(
        f"{column} {comparison} {literal(bound)}"
        for comparison, bound in ((">=", first), ("<=", last))
        if bound
    )
    include_nulls = first is None or first.isoformat() <= spec.defaults.missing_date
    return raw.filter(f"{in_range} OR {column} IS NULL" if include_nulls else in_range)


def list_expired_partitions(
    table: StoredTable, spec: TableSpec, cutoff: date
) -> list[str]:
    """List the daily partition paths before the cutoff. Rows without a known date never expire."""
    if not set(spec.date_parts) <= set(table.partition_by):
        raise ValueError(f"{table.path} is not partitioned by day")
    expired_df = table.read().filter(
        date_range_predicate(spec, date.min, cutoff - timedelta(days=1))
    )
    return sorted(
        table.folder_of(key) for (key,) in table.partitions_of(expired_df).collect()
    )


def purge_expired_partitions(
    table: StoredTable, spec: TableSpec, cutoff: date, workspace: Workspace
) -> list[str]:
    """Delete expired partitions of a table this run created in ``workspace``; return their paths.

    The library never deletes data from earlier runs or other writers, so any other table is
    rejected. For those, pass the result of :func:`list_expired_partitions` to the storage system's
    retention tooling.
    """
    expired_paths = list_expired_partitions(table, spec, cutoff)
    for path in expired_paths:
        # Also delete the month or year directory if this is its last remaining partition.
        parent = path.rpartition("/")[0]
        while parent != table.path and folders.list_children(table.spark, parent) == [
            path
        ]:
            path, parent = parent, parent.rpartition("/")[0]
        workspace.remove(path)
    return expired_paths


def count_rows_by_month(df: DataFrame, spec: TableSpec, count_column: str) -> DataFrame:
    """Return the number of silver rows per year and month as ``count_column``."""
    return df.groupBy(*spec.date_parts[:2]).agg(
        *named_columns(**{count_column: "count(*)"})
    )


def compact(
    source: StoredTable,
    target: StoredTable,
    spec: TableSpec,
    grain: str = "month",
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> RowCounts:
    """Copy a silver table into coarser partitions with files of up to roughly the target size.

    Each new partition's file count is derived from its current size in bytes and capped at its
    current file count. Rows are distributed evenly across those files. The source is not modified,
    so it stays available until readers switch to the copy.
    """
    folders.require_disjoint_paths(source.spark, source.path, target.path)
    partition_by = spec.partition_columns(grain)
    partition_keys = list(map(quote, partition_by))
    source_df = source.read().selectExpr("*", "_metadata AS _file")
    size_expr = "sum(IF(_file.row_index = 0, _file.file_size, 0))"
    file_count_expr = f"least(ceil({size_expr} / {target_file_bytes:d}), count_if(_file.row_index = 0))"
    file_counts_df = source_df.groupBy(*partition_keys).agg(
        *named_columns(_files=file_count_expr)
    )
    with Workspace(source.spark, "compaction") as workspace:
        saved_counts_df = workspace.save(file_counts_df).rows
        num_partitions = saved_counts_df.selectExpr("coalesce(sum(_files), 1)").first()[
            0
        ]
        salted_df = with_expressions(
            lookup(source_df, saved_counts_df, partition_by),
            _number="pmod(xxhash64(_file.file_path, _file.row_index), _files)",
        )
        repartitioned_df = salted_df.repartition(
            num_partitions, *partition_keys, "_number"
        ).drop("_file", "_files", "_number")
        return target.write(
            repartitioned_df, partition_by, rebalance=False, staged=False
        )


def describe_partitions(
    table: StoredTable, spec: TableSpec, /, **measures: str
) -> DataFrame:
    """Count rows, distinct ids and days, and data files per partition, plus any ``measures``."""
    _, month, day = map(quote, spec.date_parts)
    df = table.read().selectExpr("*", "_metadata.row_index AS _row_in_file")
    return df.groupBy(*table.partition_by).agg(
        *named_columns(
            row_count="count(*)",
            distinct_ids="count(DISTINCT id)",
            distinct_days=f"count(DISTINCT {month}, {day})",
            **measures,
            data_files="count_if(_row_in_file = 0)",
        )
    )

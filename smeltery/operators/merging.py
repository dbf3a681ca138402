"""Key-based replace and upsert for stored tables, rewriting only the affected partitions.

Each operation locates the keys with one full table scan that reads only the key columns.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from smeltery.functions.sql import named_columns, quote
from smeltery.operators.joins import broadcast_if_small, lookup, skewed_lookup
from smeltery.operators.ranking import max_row_per_key
from smeltery.sources.tables import StoredTable
from smeltery.sources.workspace import Workspace


def replace_keys(
    table: StoredTable, keys: DataFrame, rows: DataFrame, **commit_metadata: Any
) -> None:
    """Replace all stored rows matching ``keys`` with ``rows``, across all partitions.

    Both inputs are read several times, so they should be materialized. ``commit_metadata`` holds
    the journal or notes to record with the write.
    """
    with Workspace(table.spark, "replace") as workspace:
        keys = broadcast_if_small(keys)
        matched = workspace.save(_find_key_partitions(table, keys, rows)).rows
        _rewrite_partitions(table, keys, matched, rows, workspace, **commit_metadata)


def replace_where(table: StoredTable, condition: str, rows: DataFrame) -> None:
    """Replace all stored rows matching a SQL condition with ``rows``."""
    with Workspace(table.spark, "replace") as workspace:
        partitions = workspace.save(
            table.partitions_of(table.read().filter(condition), rows)
        )
        if partitions.counted:
            retained = table.read_partitions(partitions.rows).filter(
                f"({condition}) IS NOT TRUE"
            )
            merged = retained.unionByName(rows, allowMissingColumns=True)
            table.replace_partitions(merged, partitions.rows)


def upsert(
    table: StoredTable,
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    journal_columns: Sequence[str] = (),
) -> int:
    """Upsert the latest change for each key and return the number of keys changed.

    Stored rows keep the ``order_by`` columns of the change that wrote them. Rows from a full load
    have none and are treated as older than any change. Stale, duplicate and replayed changes are
    therefore ignored, and an interrupted run is safe to retry. The old and new values of
    ``journal_columns`` are recorded in the table's journal.
    """
    table.recover()
    with Workspace(table.spark, "upsert") as workspace:
        latest = workspace.save(max_row_per_key(changes, [key], order_by))
        if not latest.counted:
            return 0
        keys = broadcast_if_small(latest.rows.select(quote(key)))
        matched = workspace.save(
            _find_key_partitions(
                table, keys, latest.rows, [*order_by, *journal_columns]
            )
        ).rows
        if set(order_by) <= set(matched.columns):
            latest = workspace.save(
                _filter_newer_changes(latest.rows, matched, key, order_by)
            )
            keys = broadcast_if_small(latest.rows.select(quote(key)))
            matched = lookup(matched, keys, key, "left_semi")
        if latest.counted:
            old, new = (
                df.select(*map(quote, journal_columns)) for df in (matched, latest.rows)
            )
            journal = old.union(new) if journal_columns else None
            _rewrite_partitions(
                table, keys, matched, latest.rows, workspace, journal=journal
            )
        return latest.counted


def _find_key_partitions(
    table: StoredTable,
    keys: DataFrame,
    rows: DataFrame,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the partitions containing each key, plus any ``extra_columns`` the table has.

    Rows are deduplicated before any shuffle, so hot keys need no salting. If the keys are
    broadcast, Spark pushes the join below the deduplication and shuffles only the matches.
    """
    stored = table.read()
    table.require_changeable(stored.unionByName(rows, allowMissingColumns=True))
    columns = {*keys.columns, *table.partition_by, *extra_columns}
    key_partitions = stored.select(
        *(quote(name) for name in stored.columns if name in columns)
    ).distinct()
    return lookup(key_partitions, keys, keys.columns, "left_semi")


def _filter_newer_changes(
    latest: DataFrame, stored: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    version = f"struct({', '.join(map(quote, order_by))})"
    stored_by_key = stored.dropna(subset=list(order_by)).groupBy(quote(key))
    joined = lookup(
        latest, stored_by_key.agg(*named_columns(_applied=f"max({version})")), key
    )
    return joined.filter(f"_applied IS NULL OR {version} > _applied").drop("_applied")


def _rewrite_partitions(
    table: StoredTable,
    keys: DataFrame,
    matched: DataFrame,
    rows: DataFrame,
    workspace: Workspace,
    **commit_metadata: Any,
) -> None:
    partitions = workspace.save(table.partitions_of(matched, rows)).rows
    retained = skewed_lookup(
        table.read_partitions(partitions), keys, keys.columns, "left_anti"
    )
    table.replace_partitions(
        retained.unionByName(rows, allowMissingColumns=True),
        partitions,
        **commit_metadata,
    )

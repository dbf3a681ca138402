"""Parquet tables with Hive-style partitioning, compatible with any Parquet reader.

Each table has a ``_layout.json`` metadata file, written after the data. It marks the table as
complete and records its generation and version, along with the column types and order that
partition directories alone would lose. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from smeltery.functions.sql import literal, named_columns, quote
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import broadcast_if_small
from smeltery.session import run_concurrently
from smeltery.sources import folders
from smeltery.sources.workspace import Workspace

# Spark's partition directory naming: the null placeholder and the characters it percent-encodes.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

# Maximum directory name length on common file systems.
_MAX_FOLDER_NAME_BYTES = 255
_FOLDER_BATCH_SIZE = 256


class IncompleteTableError(RuntimeError):
    """Raised when a table was never written or its last write did not finish."""


@dataclass(frozen=True)
class RowCounts:
    """The number of rows a job read and wrote."""

    read: int
    written: int

    @property
    def dropped(self) -> int:
        """The number of rows read but not written."""
        return self.read - self.written


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table stored at a path.

    Except for initial and unstaged writes, changes are written to a staging directory first. A
    failure during staging leaves the table unchanged; :meth:`recover` completes a change that was
    interrupted afterwards. ``notes`` are small metadata entries committed together with the data.
    """

    spark: SparkSession
    path: str

    def is_complete(self) -> bool:
        """Return whether the last write or partition update completed."""
        written = self._layout() is not None or folders.exists(
            self.spark, f"{self.path}/_SUCCESS"
        )
        return written and not self._unfinished_changes()

    def is_streamed(self) -> bool:
        """Return whether the table is a streaming sink, where Spark reads only logged files."""
        return folders.exists(self.spark, f"{self.path}/_spark_metadata")

    def read(self) -> DataFrame:
        """Read the table with the types and column order it was written with."""
        if not self.is_complete():
            raise IncompleteTableError(f"{self.path} is absent or only partly written")
        metadata = self._layout()
        if metadata is None:
            return self.spark.read.parquet(self.path)
        schema = StructType.fromJson(metadata["schema"])
        stored_df = self.spark.read.schema(schema).parquet(self.path)
        return stored_df.selectExpr(*map(quote, schema.names))

    def row_count(self) -> int:
        """Return the row count from the table metadata, falling back to a scan."""
        recorded_count = self._recorded("rows") if self.is_complete() else None
        return self.read().count() if recorded_count is None else recorded_count

    @property
    def generation(self) -> str | None:
        """An id that changes on every full overwrite and is otherwise stable."""
        return self._recorded("generation")

    @property
    def mark(self) -> list:
        """The current ``[generation, version]``, used as a bookmark for :meth:`changes_since`."""
        return [self.generation, self._recorded("version") or 0]

    @property
    def notes(self) -> dict:
        """Custom metadata recorded by writers since the last full overwrite."""
        return self._recorded("notes") or {}

    def changes_since(self, bookmark: Sequence | None = None) -> DataFrame | None:
        """Return the journal entries after a bookmark, or by default since the journal's last gap.

        Return ``None`` if nothing changed or the journal does not cover every change since then.
        """
        (generation, version), min_version = (
            self.mark,
            self._recorded("journal_from") or 0,
        )
        since_generation, since_version = bookmark or (generation, min_version)
        if since_generation != generation or not min_version <= since_version < version:
            return None
        return self.spark.read.parquet(
            *map(self._journal, range(since_version + 1, version + 1))
        )

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        keep: str | None = None,
        rebalance: bool = True,
        staged: bool = True,
        notes: Mapping[str, Any] | None = None,
    ) -> RowCounts:
        """Overwrite the whole table.

        Args:
            df: The data to write. If the write is staged, it may read from this table.
            partition_by: The partition columns.
            keep: A boolean column of ``df``. Rows where it is false are counted but not written.
            rebalance: Shuffle each partition into evenly sized files, splitting large partitions
                across tasks. Disabling it avoids the shuffle, which suits a handful of partitions.
            staged: Protect an existing table against any failure, at the cost of writing twice.
                Otherwise it is safe only from failures before the shuffle, such as bad input.
            notes: Custom metadata that replaces the table's existing notes.
        """
        folders.require_safe_overwrite(self.spark, self.path)
        self.recover()
        schema = StructType([field for field in df.schema if field.name != keep])
        df = _validate_partition_values(_nullify_excluded_rows(df, keep), partition_by)
        metadata = _new_table_metadata(schema, partition_by) | {"notes": notes}
        if staged and self.is_complete():
            # A full overwrite clears the table directory, so stage in a sibling directory.
            with self._staging(self._beside, "static") as (staging_dir, change):
                counts = _save(df, f"{staging_dir}/rows", (), "static", keep)
                change.update(
                    layout=metadata | {"rows": counts.written}, rebalance=rebalance
                )
        else:
            counts = _save(df, self.path, partition_by, "static", keep, rebalance)
            self._record(metadata | {"rows": counts.written})
        return counts

    def declare(self, schema: StructType, partition_by: Sequence[str]) -> None:
        """Record the schema and partitioning of an externally written table."""
        self._record(_new_table_metadata(schema, partition_by))

    @property
    def partition_by(self) -> list[str]:
        """The table's partition columns."""
        metadata = self._layout()
        if metadata is None:
            raise IncompleteTableError(f"{self.path} has no recorded layout")
        return metadata["partition_by"]

    def partitions_of(self, *dfs: DataFrame) -> DataFrame:
        """Return the distinct partition keys of the given DataFrames in a ``partition`` column."""
        columns = list(map(quote, self.partition_by))
        values_df = reduce(DataFrame.union, (df.selectExpr(*columns) for df in dfs))
        return values_df.distinct().selectExpr(f"{self._key()} AS partition")

    def read_partitions(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions listed in a materialized DataFrame of keys, pruning all others."""
        # Dynamic partition pruning only applies if the other side of the join has a filter.
        filter_df = broadcast_if_small(keys_df.toDF("_partition")).filter(
            "_partition != ''"
        )
        return self.read().join(
            filter_df, expr(f"{self._key()} = _partition"), "left_semi"
        )

    def folder_of(self, key: str) -> str:
        """Return the directory path for a partition key."""
        segments = (
            f"{_escape_partition_value(column)}={_escape_partition_value(value)}"
            for column, value in json.loads(key).items()
        )
        return "/".join([self.path, *segments])

    def replace_partitions(
        self,
        df: DataFrame,
        stale_partitions: DataFrame | None = None,
        *,
        journal: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> int:
        """Overwrite the partitions present in ``df`` and return the number of rows written.

        Partitions in ``stale_partitions`` that receive no rows are truncated; all others keep their
        files. ``df`` may read from this table and may add columns to it. ``journal`` holds the
        change records for :meth:`changes_since`.
        """
        metadata = self._next_layout(df, journal, notes)
        with self._staging(self._inside, "dynamic") as (staging_dir, change):
            validated_df = _validate_partition_values(df, self.partition_by)
            rows_written = _save(
                validated_df, f"{staging_dir}/rows", (), "static"
            ).written
            if stale_partitions is not None:
                staged_df = self.spark.read.schema(df.schema).parquet(
                    f"{staging_dir}/rows"
                )
                emptied_df = stale_partitions.subtract(self.partitions_of(staged_df))
                change["emptied"] = _save(
                    emptied_df, f"{staging_dir}/emptied", (), "static"
                ).written
            change["layout"] = metadata | {"rows": None}
        return rows_written

    def append(
        self,
        df: DataFrame,
        *,
        journal: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> int:
        """Append rows as new files in an all-or-nothing write and return the number appended.

        Existing rows are not rewritten. Columns missing from ``df`` are filled with nulls. See
        :meth:`replace_partitions` for ``journal``.
        """
        self.recover()
        df = self.read().filter("false").unionByName(df, allowMissingColumns=True)
        metadata = self._next_layout(df, journal, notes)
        with self._staging(self._inside, "append") as (staging_dir, change):
            validated_df = _validate_partition_values(df, self.partition_by)
            rows_added = _save(
                validated_df, f"{staging_dir}/rows", self.partition_by, "static"
            ).written
            old_count = metadata.get("rows")
            change["layout"] = metadata | {
                "rows": None if old_count is None else old_count + rows_added
            }
        return rows_added

    def recover(self) -> None:
        """Apply any changes that an earlier run staged but did not complete."""
        for staging_dir in self._unfinished_changes():
            self._apply(staging_dir)

    def require_changeable(self, df: DataFrame) -> None:
        """Raise unless the table supports partial updates and ``df`` has a compatible schema."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        if self.is_streamed():
            raise ValueError(
                f"{self.path} belongs to a stream, whose log would hide the change"
            )
        schema = StructType.fromJson(self._layout()["schema"])
        missing = {
            (field.name, field.dataType.simpleString()) for field in schema
        } - set(df.dtypes)
        if missing:
            raise ValueError(
                f"the change drops or retypes columns of {self.path}: {sorted(missing)}"
            )

    @property
    def _inside(self) -> str:
        return f"{self.path}/_staged"

    @property
    def _beside(self) -> str:
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{slash}_{name}.staged"

    def _journal(self, version: int) -> str:
        return f"{self.path}/_journal/{version}"

    def _layout(self) -> dict | None:
        return folders.read_marker(self.spark, f"{self.path}/_layout.json")

    def _recorded(self, key: str) -> Any:
        return (self._layout() or {}).get(key)

    def _record(self, metadata: dict) -> None:
        folders.write_marker(self.spark, f"{self.path}/_layout.json", metadata)

    def _key(self) -> str:
        names = map(quote, self.partition_by)
        values = ", ".join(
            f"nullif(CAST({name} AS string), '') AS {name}" for name in names
        )
        return f"to_json(struct({values}), map('ignoreNullFields', 'false'))"

    def _next_layout(
        self, df: DataFrame, journal: DataFrame | None, notes: Mapping[str, Any] | None
    ) -> dict:
        """Return the metadata for a partial update, writing its journal ahead of the data."""
        self.recover()
        self.require_changeable(df)
        version = self.mark[1] + 1
        metadata = self._layout() | {
            "schema": df.schema.jsonValue(),
            "version": version,
            "notes": {**self.notes, **(notes or {})},
        }
        if journal is None:
            return metadata | {"journal_from": version}
        journal.distinct().write.parquet(self._journal(version), mode="overwrite")
        return metadata

    @contextmanager
    def _staging(self, parent: str, mode: str) -> Iterator[tuple[str, dict]]:
        """Yield a staging directory and a change manifest, then apply the change on success."""
        workspace = Workspace(self.spark, "change", parent=parent)
        change = {"mode": mode}
        try:
            yield workspace.path, change
        except Exception:
            workspace.remove(workspace.path)
            raise
        folders.write_marker(self.spark, f"{workspace.path}/change.json", change)
        self._apply(workspace.path)
        workspace.remove(workspace.path)

    def _unfinished_changes(self) -> list[str]:
        return [
            staging_dir
            for parent in (self._inside, self._beside)
            for staging_dir in folders.list_children(self.spark, parent)
            if folders.read_marker(self.spark, f"{staging_dir}/applied.json") is None
            and folders.read_marker(self.spark, f"{staging_dir}/change.json")
        ]

    def _apply(self, staging_dir: str) -> None:
        change = folders.read_marker(self.spark, f"{staging_dir}/change.json")
        metadata, mode = change["layout"], change["mode"]
        if mode == "append":
            folders.publish_files(self.spark, f"{staging_dir}/rows", self.path)
        else:
            schema = StructType.fromJson(metadata["schema"])
            partition_by = metadata["partition_by"]
            staged_df = self.spark.read.schema(schema).parquet(f"{staging_dir}/rows")
            _save(
                staged_df,
                self.path,
                partition_by,
                mode,
                rebalance=change.get("rebalance", True),
            )
            if change.get("emptied"):
                self._empty(
                    f"{staging_dir}/emptied",
                    staged_df.drop(*partition_by).filter("false"),
                )
        self._record(metadata)
        folders.write_marker(self.spark, f"{staging_dir}/applied.json", {})

    def _empty(self, keys_path: str, empty_df: DataFrame) -> None:
        """Truncate partitions individually, since dynamic overwrite skips those with no new rows."""
        keys = self.spark.read.parquet(keys_path).toLocalIterator()
        while paths := [
            self.folder_of(key) for (key,) in islice(keys, _FOLDER_BATCH_SIZE)
        ]:
            run_concurrently(
                self.spark,
                lambda path: empty_df.write.parquet(path, mode="overwrite"),
                paths,
            )


def _new_table_metadata(schema: StructType, partition_by: Sequence[str]) -> dict:
    metadata = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
    return metadata | {"generation": uuid4().hex}


def _nullify_excluded_rows(df: DataFrame, keep: str | None) -> DataFrame:
    """Null out rows that will be counted but not written, to reduce shuffle size."""
    if keep is None:
        return df
    data_columns = (name for name in df.columns if name != keep)
    return with_expressions(
        df, **{c: f"IF({quote(keep)}, {quote(c)}, NULL)" for c in data_columns}
    )


def _validate_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Fail the query before any file changes if a partition directory name would be too long."""

    def build_length_check(column: str) -> str:
        value = quote(column)
        max_bytes = _MAX_FOLDER_NAME_BYTES - len(
            f"{_escape_partition_value(column)}=".encode()
        )
        escape_count = (
            f"regexp_count({value}, {literal(_PARTITION_ESCAPE_PATTERN.pattern)})"
        )
        size = f"octet_length({value})"
        message = literal(
            f"a value of the partition column {column} is too long for a folder: "
        )
        return f"""IF({size} > {max_bytes // 3} AND {size} + 2 * {escape_count} > {max_bytes},
            raise_error({message} || left({value}, 50)), {value})"""

    string_columns = (
        name for name, dtype in df.dtypes if name in partition_by and dtype == "string"
    )
    return with_expressions(
        df, **{name: build_length_check(name) for name in string_columns}
    )


def _save(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    keep: str | None = None,
    rebalance: bool = True,
) -> RowCounts:
    if partition_by and rebalance:
        df = df.hint("rebalance", *map(quote, partition_by))
    # Observe after the last shuffle so the counts stay exact even if map tasks are retried.
    observation = Observation()
    predicate = quote(keep) if keep else "true"
    df = df.observe(
        observation, *named_columns(read="count(*)", written=f"count_if({predicate})")
    )
    writer = (df.filter(predicate).drop(keep) if keep else df).write
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return RowCounts(**observation.get)


def _escape_partition_value(value: str | None) -> str:
    if value is None:
        return _NULL_PARTITION_NAME
    return _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)

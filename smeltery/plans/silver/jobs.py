"""Jobs that ingest a source into bronze and clean it into its silver table."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.sql import quote
from smeltery.lake import Lake, Tables
from smeltery.operators.cleaning import to_silver
from smeltery.operators.frames import with_expressions
from smeltery.plans.silver import validation
from smeltery.rules import TableSpec
from smeltery.sources import folders
from smeltery.sources.exports import detect_format, read_source, write_export
from smeltery.sources.tables import RowCounts, StoredTable
from smeltery.sources.workspace import Workspace

log = logging.getLogger(__name__)


def validate_export_columns(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Raise ``ValueError`` if a Parquet export lacks a column that is required or has a default.

    With the declared schema, the column would be read as null, so cleaning would drop every row or
    impute every value. One file's footer is usually enough; schemas are merged across all files
    only if that file lacks a column.
    """
    if detect_format(path) != "parquet":
        return
    expected_columns = dict.fromkeys(
        [*spec.required, *spec.defaults.scalars, *spec.defaults.lists]
    )
    for merge_schema in (False, True):
        actual_columns = {
            name.lower()
            for name in spark.read.parquet(path, mergeSchema=merge_schema).columns
        }
        missing_columns = [
            name
            for name in expected_columns
            if name.lower() not in actual_columns and name not in spec.derived
        ]
        if not missing_columns:
            return
    raise ValueError(
        f"the rules name columns that {path} lacks: {', '.join(missing_columns)}"
    )


def ingest_to_bronze(source: Tables, lake: Lake, spec: TableSpec) -> None:
    """Copy a raw table to the bronze layer in its declared format, unless the source is there."""
    source_path = source.raw_path(spec)
    target_path = lake.raw_path(spec)
    if not folders.contains_path(lake.spark, target_path, source_path):
        validate_export_columns(lake.spark, source_path, spec)
        write_export(source.raw(spec), target_path, spec.multiline)


def ensure_export_path(source: Tables, spec: TableSpec, workspace: Workspace) -> str:
    """Return a path to the raw table in its declared format, staging in ``workspace`` if needed."""
    if detect_format(source.raw_path(spec)) == detect_format(spec.export):
        return source.raw_path(spec)
    staging_lake = Lake(source.spark, workspace.path)
    ingest_to_bronze(source, staging_lake, spec)
    return staging_lake.raw_path(spec)


def run_silver_job(
    spec: TableSpec,
    source_path: str,
    target: StoredTable,
    *,
    grain: str = "day",
    as_of: datetime | None = None,
    parents: Mapping[str, StoredTable] | None = None,
    quarantine: StoredTable | None = None,
) -> RowCounts:
    """Overwrite a silver table with a cleaned export, using one scan, one shuffle and one write.

    ``grain`` is the finest date partition level, and ``as_of`` sets ``received_at``. A source with
    optional rules is validated first, against the ``parents`` those rules reference. Rejected rows
    are written to ``quarantine``, if given, and the counts are recorded in the table's notes under
    ``validation``.
    """
    folders.require_disjoint_paths(target.spark, source_path, target.path)
    validate_export_columns(target.spark, source_path, spec)
    raw_df = read_source(target.spark, source_path, spec)
    partition_by = spec.partition_columns(grain)
    if spec.is_validated:
        with Workspace(target.spark, "validation") as workspace:
            parent_dfs = {name: table.read() for name, table in (parents or {}).items()}
            validated = workspace.save(
                validation.validate_rows(raw_df, spec, parent_dfs)
            )
            if quarantine:
                folders.require_disjoint_paths(
                    target.spark, source_path, quarantine.path
                )
                quarantine.write(
                    validated.rows.filter("reason IS NOT NULL"), ["reason"]
                )
            notes = {"validation": validation.tally(validated.rows, spec)}
            accepted_df = validation.clean_accepted_rows(validated.rows, spec, as_of)
            written_count = target.write(
                accepted_df, partition_by, staged=False, notes=notes
            ).written
        counts = RowCounts(validated.counted, written_count)
    else:
        cleaned_df = to_silver(raw_df, spec, as_of=as_of, mark="_complete")
        counts = target.write(cleaned_df, partition_by, keep="_complete", staged=False)
    log.info(
        "%s: read %d, dropped %d, wrote %d",
        spec.name,
        counts.read,
        counts.dropped,
        counts.written,
    )
    if counts.read and not counts.written:
        log.warning("%s: no row has all of %s", spec.name, ", ".join(spec.required))
    return counts


def store_silver(source: Tables, lake: Lake, spec: TableSpec) -> StoredTable:
    """Build a source's silver table in a lake and return it."""
    table = lake.silver_table(spec)
    run_silver_job(spec, source.raw_path(spec), table)
    return table


def ensure_silver(source: Tables, lake: Lake, spec: TableSpec) -> StoredTable:
    """Return a source's silver table, building it only if the lake has no complete copy."""
    table = lake.silver_table(spec)
    table.recover()
    return table if table.is_complete() else store_silver(source, lake, spec)


def format_dates_as_strings(df: DataFrame) -> DataFrame:
    """Cast date columns to ``yyyy-MM-dd`` strings, since Python cannot represent year zero."""
    date_exprs = {
        name: f"string({quote(name)})"
        for name, sql_type in df.dtypes
        if sql_type == "date"
    }
    return with_expressions(df, **date_exprs)

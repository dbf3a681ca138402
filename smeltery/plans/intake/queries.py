"""Queries that read landed export files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import CLIENTS, DEPARTMENTS, EMPLOYEES, LANDED_FILES, TASKS
from smeltery.lake import Lake, open_tables
from smeltery.plans.intake import files
from smeltery.sources import landed

log = logging.getLogger(__name__)


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).raw(LANDED_FILES)


def read_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its format, read status and record count."""
    return files.build_file_inventory(_read_landed_files(spark, data_dir))


def scan_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed department files, whose quoted fields span lines, into string columns."""
    exports = landed.filter_files(
        _read_landed_files(spark, data_dir), DEPARTMENTS.silver_name, "csv"
    )
    return landed.parse_csv(exports, DEPARTMENTS.columns)


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed client files with their declared schema; type mismatches become null."""
    exports = landed.filter_files(
        _read_landed_files(spark, data_dir), CLIENTS.silver_name, "csv"
    )
    return landed.parse_csv(exports, CLIENTS.columns)


def scan_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the landed JSON files to detect drift from the declared schema."""
    return files.infer_json_fields(
        _read_landed_files(spark, data_dir), [EMPLOYEES, TASKS]
    )


def scan_json_typed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Parse the landed task files with their declared schema and quarantine corrupt file paths."""
    exports = landed.filter_files(
        _read_landed_files(spark, data_dir), TASKS.silver_name, "json"
    )
    quarantine_table = Lake.at(spark, lake_dir).table(
        "quarantine", "corrupt_task_files"
    )
    if corrupt_count := quarantine_table.write(
        landed.find_corrupt_json(exports)
    ).written:
        log.warning(
            "%d task files cannot be parsed; their paths are in %s",
            corrupt_count,
            quarantine_table.path,
        )
    return landed.parse_json(exports, TASKS.columns)

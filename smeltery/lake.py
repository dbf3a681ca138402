"""Table locations and readers for a layered data lake or a flat directory of Parquet extracts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.cleaning import to_silver
from smeltery.rules import Feed, TableSpec
from smeltery.sources import folders
from smeltery.sources.exports import read_source
from smeltery.sources.tables import StoredTable
from smeltery.sources.workspace import Workspace


@dataclass(frozen=True)
class Extracts:
    """A directory that stores each raw table as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def raw_path(self, table: TableSpec | Feed) -> str:
        """Return the path of a table's extract."""
        return f"{self.root}/{table.name}.parquet"

    def raw(self, table: TableSpec | Feed) -> DataFrame:
        """Read a table's raw extract."""
        return read_source(self.spark, self.raw_path(table), table)

    def silver(self, spec: TableSpec) -> DataFrame:
        """Read a table's raw extract and apply its silver cleaning rules."""
        return to_silver(self.raw(spec), spec)


@dataclass(frozen=True)
class Lake:
    """A data lake with one subdirectory per layer: ``bronze``, ``silver``, ``gold`` and so on."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Open the lake at ``root``, defaulting to a new one in the shared scratch directory."""
        return cls(spark, root or Workspace(spark, "lake").path)

    def raw_path(self, table: TableSpec | Feed) -> str:
        """Return the path of a table's bronze export."""
        return f"{self.root}/bronze/{table.export}"

    def raw(self, table: TableSpec | Feed) -> DataFrame:
        """Read a table's raw rows from the bronze layer."""
        return read_source(self.spark, self.raw_path(table), table)

    def silver(self, spec: TableSpec) -> DataFrame:
        """Read a table from the silver layer."""
        return self.silver_table(spec).read()

    def table(self, layer: str, name: str) -> StoredTable:
        """Return the named table in the given layer."""
        return StoredTable(self.spark, f"{self.root}/{layer}/{name}")

    def silver_table(self, spec: TableSpec) -> StoredTable:
        """Return the silver table for a source."""
        return self.table("silver", spec.silver_name)

    def quarantine_table(self, spec: TableSpec) -> StoredTable:
        """Return the quarantine table for source rows that failed validation."""
        return self.table("quarantine", f"invalid_{spec.silver_name}")

    @property
    def gold_table(self) -> StoredTable:
        """The department analytics data mart."""
        return self.table("gold", "department_analytics")

    @property
    def quality_table(self) -> StoredTable:
        """The missing-value report."""
        return self.table("quality", "missing_values")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this lake."""
        return f"{self.root}/checkpoints/{stream_name}"


Tables = Extracts | Lake


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open ``data_dir`` as a ``Lake`` if it has a bronze layer, otherwise as ``Extracts``."""
    is_lake = folders.exists(spark, f"{data_dir}/bronze")
    return Lake(spark, data_dir) if is_lake else Extracts(spark, data_dir)


def read_silver_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read one silver DataFrame per spec from ``data_dir``."""
    tables = open_tables(spark, data_dir)
    return [tables.silver(spec) for spec in specs]

"""A bronze, silver and gold data lake on Spark: cleaning rules, quality checks and marts."""

from smeltery.lake import Extracts, Lake
from smeltery.operators.cleaning import to_silver
from smeltery.rules import Defaults, TableSpec
from smeltery.sources.tables import StoredTable

__all__ = ["Defaults", "Extracts", "Lake", "StoredTable", "TableSpec", "to_silver"]

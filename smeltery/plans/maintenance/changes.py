"""Apply incremental changes to stored tables. Every job is safe to rerun after an interruption."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import CHANGE_ORDER
from smeltery.functions.parsing import parse_known_date
from smeltery.functions.sql import quote
from smeltery.operators.cleaning import add_date_parts, to_silver
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import skewed_lookup
from smeltery.operators.merging import replace_keys, upsert
from smeltery.operators.ranking import max_row_per_key
from smeltery.rules import TableSpec
from smeltery.sources.exports import read_export
from smeltery.sources.tables import StoredTable
from smeltery.sources.workspace import Workspace


def apply_updates(table: StoredTable, spec: TableSpec, updates: DataFrame) -> int:
    """Clean a raw change feed, upsert it into a silver table and return the number of changed ids.

    Updates rejected during cleaning have no effect. Upserted rows keep their ``update_id`` and
    ``changed_at`` so that later runs can detect stale updates.
    """
    return upsert(table, to_silver(updates, spec), "id", CHANGE_ORDER, spec.journaled)


def append_silver(
    table: StoredTable, spec: TableSpec, rows: DataFrame, **notes: object
) -> int:
    """Append materialized, cleaned rows to a silver table and its journal; return the row count."""
    journal_df = rows.select(*map(quote, spec.journaled)) if spec.journaled else None
    return table.append(rows, journal=journal_df, notes=notes)


def with_update_id(silver_df: DataFrame) -> DataFrame:
    """Return silver rows with their source ``update_id``, which is null after a full load."""
    if "update_id" in silver_df.columns:
        return silver_df.drop("changed_at")
    return with_expressions(silver_df, update_id="bigint(NULL)")


def repair_dates(table: StoredTable, spec: TableSpec, updates: DataFrame) -> int:
    """Move year-zero rows to the partition of their latest corrected date; return the row count.

    Any update with a known date counts as a correction. Only its date is applied.
    """
    date_column = quote(spec.date_column)
    year_column = quote(spec.date_parts[0])
    date_expr = parse_known_date(date_column, dict(updates.dtypes)[spec.date_column])
    dated_df = updates.selectExpr(
        "id", *CHANGE_ORDER, f"{date_expr} AS _corrected"
    ).dropna()
    corrections_df = max_row_per_key(dated_df, ["id"], CHANGE_ORDER).drop(*CHANGE_ORDER)
    table.recover()
    existing_df = table.read()
    undated_df = existing_df.filter(f"{year_column} = 0")
    matched_df = skewed_lookup(undated_df, corrections_df, "id", "inner")
    corrected_expr = f"CAST(_corrected AS {dict(existing_df.dtypes)[spec.date_column]})"
    corrected_df = with_expressions(
        matched_df, **{spec.date_column: corrected_expr}
    ).drop("_corrected")
    with Workspace(table.spark, "repair") as workspace:
        repaired = workspace.save(
            add_date_parts(corrected_df, spec.date_column, spec.date_parts)
        )
        if repaired.counted:
            replace_keys(
                table,
                repaired.rows.selectExpr("id", f"0 AS {year_column}").distinct(),
                repaired.rows,
            )
        return repaired.counted


def clean_deliveries(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read and clean the Parquet deliveries in ``<path>/delivery=<name>`` as one table.

    Columns are matched to the declared schema by name, and any column absent from a delivery is
    treated as missing. This avoids merging schemas from file footers.
    """
    raw_df = read_export(spark, path, {**spec.raw_columns, "delivery": "string"})
    return to_silver(raw_df, spec, carry=["delivery"])

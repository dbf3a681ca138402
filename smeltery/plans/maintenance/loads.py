"""Incrementally load newly landed files into silver and gold, processing each file exactly once.

A load first registers its files in the lake's manifest. Each silver table then appends the rows
from its pending loads and records the latest load number in the same commit. Rerunning an
interrupted load therefore performs only the remaining work.
"""

from functools import partial

from pyspark.sql import DataFrame

from smeltery.company import CLIENTS, DEPARTMENTS, EMPLOYEES, TASKS
from smeltery.functions.sql import literal, named_columns, is_in, array_of_structs
from smeltery.lake import Lake
from smeltery.operators.cleaning import to_silver
from smeltery.operators.joins import broadcast_if_small
from smeltery.plans.gold.mart import update_mart
from smeltery.plans.intake.files import build_file_inventory
from smeltery.plans.maintenance.changes import append_silver
from smeltery.rules import TableSpec
from smeltery.session import run_concurrently
from smeltery.sources import folders, landed
from smeltery.sources.exports import detect_format
from smeltery.sources.tables import StoredTable
from smeltery.sources.workspace import Workspace

# Sources ingested from the landing zone, each from a directory named after its silver table.
LANDING_SPECS = (DEPARTMENTS, CLIENTS, EMPLOYEES, TASKS)

_SOURCE_NAME_EXPR = "regexp_extract(path, '^([^/]*)/')"
_PARSERS = {"csv": landed.parse_csv, "json": landed.parse_json}


def get_load_manifest(lake: Lake) -> StoredTable:
    """Return the manifest of each file's ``load_number``, ``records`` and rejection ``reason``."""
    return lake.table("loads", "files")


def load_new_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Resume the last load if it was interrupted, then load and report on newly landed files."""
    get_load_manifest(lake).recover()
    last_load = get_load_manifest(lake).notes.get("load", 0)
    if last_load:
        run_load(lake, files, last_load)
    return run_load(lake, files, last_load + 1)


def run_load(lake: Lake, files: DataFrame, number: int) -> DataFrame:
    """Run load ``number`` over the landed files and return its counts for each source.

    The four silver tables must already exist. A load's file list is fixed once it starts, and
    rerunning a completed load only returns its saved report. A silver table that was rebuilt from
    its export is backfilled with the files from all earlier loads.
    """
    report_path = f"{lake.root}/loads/reports/{number}.json"
    report = folders.read_marker(lake.spark, report_path)
    if report is None:
        _register_new_files(get_load_manifest(lake), files, number)
        counts = run_concurrently(
            lake.spark, partial(_append_source_rows, lake, files, number), LANDING_SPECS
        )
        update_mart(
            lake.silver_table(EMPLOYEES),
            lake.silver_table(DEPARTMENTS),
            lake.gold_table,
        )
        aggregations = named_columns(
            gold_rows="count(*)", gold_employees="coalesce(sum(total_employees), 0)"
        )
        gold_counts = lake.gold_table.read().agg(*aggregations).first().asDict()
        report = {
            spec.silver_name: source_counts | gold_counts
            for spec, source_counts in zip(LANDING_SPECS, counts, strict=True)
        }
        folders.write_marker(lake.spark, report_path, report)
    rows_expr = array_of_structs(
        {"load_number": str(number), "source": literal(source)}
        | {name: f"{count}L" for name, count in counts.items()}
        for source, counts in report.items()
    )
    return lake.spark.sql(f"SELECT inline({rows_expr})")


def _register_new_files(manifest: StoredTable, files: DataFrame, number: int) -> None:
    manifest.recover()
    last_load = manifest.notes.get("load", 0)
    if number <= last_load:
        return
    formats = {spec.silver_name: detect_format(spec.export) for spec in LANDING_SPECS}
    new_files_df = files.filter(is_in(_SOURCE_NAME_EXPR, formats))
    with Workspace(manifest.spark, "load") as workspace:
        if last_load:
            new_paths_df = new_files_df.select("path").join(
                manifest.read(), "path", "left_anti"
            )
            new_files_df = new_files_df.join(
                broadcast_if_small(workspace.save(new_paths_df).rows),
                "path",
                "left_semi",
            )
        format_cases = " ".join(
            f"WHEN '{source}' THEN '{fmt}'" for source, fmt in formats.items()
        )
        reason_expr = f"""IF(format <=> CASE {_SOURCE_NAME_EXPR} {format_cases} END,
            nullif(status, 'read'), 'wrong_suffix')"""
        records_expr = f"IF({reason_expr} IS NULL, records, 0)"
        entries_df = build_file_inventory(new_files_df).select(
            "path",
            *named_columns(
                source=_SOURCE_NAME_EXPR,
                reason=reason_expr,
                records=records_expr,
                load_number=str(number),
            ),
        )
        if last_load:
            manifest.append(entries_df, notes={"load": number})
        else:
            manifest.write(entries_df, ["load_number"], notes={"load": number})


def _append_source_rows(
    lake: Lake, files: DataFrame, number: int, spec: TableSpec
) -> dict[str, int]:
    table = lake.silver_table(spec)
    table.recover()
    manifest_df = (
        get_load_manifest(lake).read().filter(f"source = {literal(spec.silver_name)}")
    )
    if (last_load := table.notes.get("load", 0)) < number:
        pending_df = manifest_df.filter(
            f"reason IS NULL AND load_number BETWEEN {last_load + 1} AND {number}"
        )
        pending_files_df = files.join(
            broadcast_if_small(pending_df.select("path")), "path", "left_semi"
        )
        raw_df = _PARSERS[detect_format(spec.export)](
            pending_files_df, spec.columns
        ).drop("path")
        with Workspace(lake.spark, "load") as workspace:
            cleaned = workspace.save(to_silver(raw_df, spec))
            append_silver(
                table, spec, cleaned.rows, load=number, rows_added=cleaned.counted
            )
    aggregations = named_columns(
        files="count(*)",
        files_set_aside="count(reason)",
        records="coalesce(sum(records), 0)",
    )
    source_counts = (
        manifest_df.filter(f"load_number = {number}")
        .agg(*aggregations)
        .first()
        .asDict()
    )
    return source_counts | {
        "rows_added": table.notes["rows_added"],
        "rows_stored": table.row_count(),
    }

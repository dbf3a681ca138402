"""Maintenance jobs. Each builds its input table unless it already exists in the lake."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import (
    DEPARTMENTS,
    EMPLOYEE_UPDATES,
    EMPLOYEES,
    LANDED_FILES,
    PROJECTS,
    SALARY_HISTORY,
    TASK_UPDATES,
    TASKS,
)
from smeltery.functions.sql import literal, named_columns
from smeltery.lake import Lake, Tables, open_tables
from smeltery.operators.cleaning import to_silver
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import flag_has_parent
from smeltery.plans.gold.mart import update_mart
from smeltery.plans.maintenance import changes, loads, partitions, recovery
from smeltery.plans.maintenance.versions import ChangeHistory
from smeltery.plans.silver.jobs import ensure_silver, store_silver
from smeltery.plans.silver.queries import DATED_TASKS, quarantine_invalid_dates
from smeltery.rules import TableSpec
from smeltery.session import run_concurrently
from smeltery.sources.tables import StoredTable
from smeltery.sources.workspace import Workspace, materialize


def _ensure_silver_tables(
    source: Tables, lake: Lake, *specs: TableSpec
) -> list[StoredTable]:
    return run_concurrently(
        lake.spark, lambda spec: ensure_silver(source, lake, spec), specs
    )


def silver_partition_read(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    status: str = "In Progress",
    first: date = date(2024, 11, 15),
    last: date = date(2025, 3, 14),
) -> DataFrame:
    """Read silver projects by status and start date range, pruning all other partitions."""
    table = ensure_silver(
        open_tables(spark, data_dir), Lake.at(spark, lake_dir), PROJECTS
    )
    predicate = f"status = {literal(status)} AND {partitions.date_range_predicate(PROJECTS, first, last)}"
    columns = [
        "id",
        "name",
        "department_id",
        "client_id",
        "budget",
        *PROJECTS.partition_columns(),
    ]
    return table.read().filter(predicate).selectExpr(*columns)


def silver_partition_reload(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    first_load_before: date = date(2025, 4, 1),
    reload_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Load the salary history, reload its recent partitions and show which load wrote each day."""
    spec = SALARY_HISTORY
    raw_df = open_tables(spark, data_dir).raw(spec)
    table = Lake.at(spark, lake_dir).silver_table(spec)
    table.recover()
    if not table.is_complete():
        last = first_load_before - timedelta(days=1)
        partitions.overwrite_date_range(
            table, spec, with_expressions(raw_df, load_number="1"), last=last
        )
    partitions.overwrite_date_range(
        table, spec, with_expressions(raw_df, load_number="2"), first=reload_from
    )
    measures = named_columns(
        row_count="count(*)",
        total_salary="sum(salary)",
        load_number="coalesce(max(load_number), 1)",
    )
    return table.read().groupBy(*spec.date_parts).agg(*measures)


def silver_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 7, 16)
) -> DataFrame:
    """Build the silver salary history, purge partitions before a cutoff and report monthly counts."""
    spec = SALARY_HISTORY
    workspace = Workspace(spark, "lake")
    table = store_silver(
        open_tables(spark, data_dir), Lake(spark, workspace.path), spec
    )
    before_df = workspace.save(
        partitions.count_rows_by_month(table.read(), spec, "rows_before")
    ).rows
    partitions.purge_expired_partitions(table, spec, cutoff, workspace)
    after_df = partitions.count_rows_by_month(table.read(), spec, "remaining")
    return before_df.join(after_df, spec.date_parts[:2], "left").selectExpr(
        *before_df.columns,
        "rows_before - coalesce(remaining, 0) AS rows_purged",
        "coalesce(remaining, 0) AS rows_after",
    )


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    grain: str = "month",
    target_file_bytes: int = partitions.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the small daily partitions of the silver tasks and return partition statistics."""
    lake = Lake.at(spark, lake_dir)
    source = ensure_silver(open_tables(spark, data_dir), lake, TASKS)
    target = lake.table("silver", f"{TASKS.silver_name}_by_{grain}")
    partitions.compact(source, target, TASKS, grain, target_file_bytes)
    return partitions.describe_partitions(
        target, TASKS, total_estimated_hours="sum(estimated_hours)"
    )


def year_zero_repair(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Move tasks quarantined for an invalid date to the date partition given by a later update."""
    lake = Lake.at(spark, lake_dir)
    table = lake.table("silver", DATED_TASKS)
    table.recover()
    if not table.is_complete():
        quarantine_invalid_dates(spark, data_dir, lake.root)
    changes.repair_dates(table, TASKS, open_tables(spark, data_dir).raw(TASK_UPDATES))
    return table.read().selectExpr(
        "id",
        "raw_created_date",
        "created_date",
        *TASKS.date_parts,
        "date_state != 'valid' AND year_created_date > 0 AS repaired",
    )


def silver_employees_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert employee updates into the silver table, keeping the latest update for each id."""
    source = open_tables(spark, data_dir)
    table = ensure_silver(source, Lake.at(spark, lake_dir), EMPLOYEES)
    changes.apply_updates(table, EMPLOYEES, source.raw(EMPLOYEE_UPDATES))
    return changes.with_update_id(table.read())


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Propagate employee updates to the gold mart, recomputing only the affected departments."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    employees, departments = _ensure_silver_tables(source, lake, EMPLOYEES, DEPARTMENTS)
    update_mart(employees, departments, lake.gold_table)
    changes.apply_updates(employees, EMPLOYEES, source.raw(EMPLOYEE_UPDATES))
    update_mart(employees, departments, lake.gold_table)
    mart_df = lake.gold_table.read()
    changes_df = employees.changes_since()
    if changes_df is None:
        return with_expressions(mart_df, refreshed="false")
    return flag_has_parent(
        mart_df, "department_id", changes_df, "refreshed", "department_id"
    )


def incremental_lake_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: datetime = datetime(2025, 8, 1),
) -> DataFrame:
    """Load files landed before a cutoff through to gold, then the rest; return counts per load."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    _ensure_silver_tables(source, lake, *loads.LANDING_SPECS)
    files_df = source.raw(LANDED_FILES)
    before_cutoff_df = files_df.filter(
        f"landed_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    )
    return loads.run_load(lake, before_cutoff_df, 1).union(
        loads.run_load(lake, files_df, 2)
    )


def rejected_employee_recovery(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill rejected employees from updates and salary history; add them to silver and gold."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    employees, departments = _ensure_silver_tables(source, lake, EMPLOYEES, DEPARTMENTS)
    inputs = (
        source.raw(EMPLOYEES),
        source.raw(EMPLOYEE_UPDATES),
        source.silver(SALARY_HISTORY),
    )
    backfilled_df = materialize(recovery.backfill_rejected_rows(*inputs), "rejected")
    recovery.reprocess_rejected_rows(
        backfilled_df, employees, lake.table("quarantine", "unrecovered_employees")
    )
    update_mart(employees, departments, lake.gold_table)
    return backfilled_df.drop("raw")


def employee_change_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, buckets: int = 16
) -> DataFrame:
    """Maintain an SCD Type 2 history of each employee's department, role, salary and rating."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    tracked_columns = [
        "department_id",
        "position",
        "employment_type",
        "salary",
        "performance_score",
    ]
    states, versions = (
        lake.table("history", f"employee_{suffix}") for suffix in ("states", "versions")
    )
    history = ChangeHistory(states, versions, tracked_columns, buckets)
    history.start_from(to_silver(source.raw(EMPLOYEES), EMPLOYEES))
    history.load(to_silver(source.raw(EMPLOYEE_UPDATES), EMPLOYEES))
    return history.read()

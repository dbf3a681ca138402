"""Queries that build the silver tables and their cleaning audit reports."""

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import (
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    PROJECTS,
    SALARY_HISTORY,
    SOURCES,
    TASKS,
)
from smeltery.lake import Lake, open_tables
from smeltery.operators.frames import prepend_literal_columns, union_all
from smeltery.plans.silver import audit
from smeltery.plans.silver.jobs import (
    format_dates_as_strings,
    ensure_export_path,
    run_silver_job,
)
from smeltery.rules import TableSpec
from smeltery.session import run_concurrently
from smeltery.sources.workspace import Workspace

DATED_TASKS = "dated_tasks"


def _build_silver_from_export(
    spark: SparkSession, data_dir: str, lake_dir: str | None, spec: TableSpec
) -> DataFrame:
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    with Workspace(spark, "landing") as workspace:
        run_silver_job(
            spec, ensure_export_path(source, spec, workspace), lake.silver_table(spec)
        )
    return format_dates_as_strings(lake.silver(spec))


def silver_departments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the departments CSV into a table partitioned by founding date."""
    return _build_silver_from_export(spark, data_dir, lake_dir, DEPARTMENTS)


def silver_employees(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the employees JSON into a table partitioned by hire date, dropping personal data."""
    return _build_silver_from_export(spark, data_dir, lake_dir, EMPLOYEES)


def silver_salary_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the salary history into a table partitioned by effective date."""
    return _build_silver_from_export(spark, data_dir, lake_dir, SALARY_HISTORY)


def silver_clients(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cast and clean the clients CSV into a table partitioned by contract start."""
    return _build_silver_from_export(spark, data_dir, lake_dir, CLIENTS)


def silver_tasks(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the tasks JSON into a table partitioned by creation date."""
    return _build_silver_from_export(spark, data_dir, lake_dir, TASKS)


def silver_projects(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cast and clean the projects into a table partitioned by status and start date."""
    return _build_silver_from_export(spark, data_dir, lake_dir, PROJECTS)


def silver_new_source_by_rules(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the events source into silver using a rules file, with no source-specific code."""
    config = json.loads(
        resources.files(__package__).joinpath("events.json").read_text("utf-8")
    )
    return _build_silver_from_export(
        spark, data_dir, lake_dir, TableSpec.from_config(config)
    )


def stage_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dropped rows and changed cells for each source and cleaning stage."""
    tables = open_tables(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            audit.audit_stages(tables.raw(spec), spec), table_name=spec.name
        )
        for spec in SOURCES
    )


def default_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much filling missing values with zero lowers each numeric column's mean."""
    tables = open_tables(spark, data_dir)
    return union_all(
        prepend_literal_columns(
            audit.measure_fill_impact(tables.raw(spec), spec), table_name=spec.name
        )
        for spec in (EMPLOYEES, SALARY_HISTORY, CLIENTS, TASKS, PROJECTS)
    )


def rejected_rows_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning, and list each with its missing columns."""
    tables = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)

    def quarantine_rejected_rows(spec: TableSpec) -> DataFrame:
        table = lake.table("quarantine", f"rejected_{spec.silver_name}")
        table.write(audit.get_rejected_rows(tables.raw(spec), spec))
        reasons_df = table.read().selectExpr(
            "IF(array_contains(missing_columns, 'id'), NULL, id) AS id",
            "missing_columns",
        )
        return prepend_literal_columns(reasons_df, table_name=spec.name)

    return union_all(run_concurrently(spark, quarantine_rejected_rows, SOURCES))


def quarantine_invalid_dates(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the tasks, routing missing or unparseable creation dates to the year-zero partition."""
    table = Lake.at(spark, lake_dir).table("silver", DATED_TASKS)
    tasks_df = audit.to_silver_with_dates_quarantined(
        open_tables(spark, data_dir).raw(TASKS), TASKS
    )
    table.write(tasks_df, TASKS.partition_columns())
    columns = [
        "id",
        "raw_created_date",
        "date_state",
        "created_date",
        *TASKS.date_parts,
    ]
    return table.read().selectExpr(*columns)

"""Streaming entry points. Each processes available data; reruns on the same lake are incremental.

Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep a stream running until stopped.
Set ``files_per_batch`` to split a backlog into micro-batches that are committed separately.
"""

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import (
    DEPARTMENTS,
    EMPLOYEES,
    LANDED_FILES,
    PROJECTS,
    TASK_UPDATES,
    TASKS,
)
from smeltery.lake import Lake, open_tables
from smeltery.operators.cleaning import to_silver
from smeltery.plans.maintenance.changes import with_update_id
from smeltery.plans.silver.jobs import ensure_silver
from smeltery.streaming import jobs
from smeltery.streaming.gate import ParentChildJoiner
from smeltery.streaming.runner import Run, await_queries, read_raw_stream


def stream_silver_tasks(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean tasks as they arrive and append them to a date-partitioned table."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    table = lake.table("streamed", "tasks")
    run = Run(lake.checkpoint("tasks"), every)
    await_queries(
        jobs.start_silver(
            read_raw_stream(source, TASKS, files_per_batch), TASKS, table, run
        )
    )
    return table.read()


def stream_employee_files(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each landed employee file into silver exactly once and quarantine corrupt files."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    table = lake.table("streamed", "employees")
    run = Run(lake.checkpoint("employee_files"), every)
    quarantine_table = lake.table("quarantine", "corrupt_employee_files")
    files_df = read_raw_stream(source, LANDED_FILES, files_per_batch)
    await_queries(
        *jobs.start_json_intake(files_df, EMPLOYEES, table, quarantine_table, run)
    )
    return table.read()


def stream_quality_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the employee missing-value report as records arrive."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    table = lake.table("streamed", "missing_values")
    run = Run(lake.checkpoint("missing_values"), every)
    employees_df = read_raw_stream(source, EMPLOYEES, files_per_batch)
    await_queries(jobs.start_quality_report(employees_df, EMPLOYEES.export, table, run))
    return table.read()


def stream_department_analytics(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the department mart as employee records arrive."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    table = lake.table("streamed", "department_analytics")
    run = Run(lake.checkpoint("mart"), every)
    employees_df = read_raw_stream(source, EMPLOYEES, files_per_batch)
    await_queries(
        jobs.start_department_mart(employees_df, source.silver(DEPARTMENTS), table, run)
    )
    return table.read()


def stream_task_upsert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming changes into the silver tasks table, keeping the latest record per ID."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    table = ensure_silver(source, lake, TASKS)
    run = Run(lake.checkpoint("task_updates"), every)
    await_queries(
        jobs.start_upsert(
            read_raw_stream(source, TASK_UPDATES, files_per_batch), TASKS, table, run
        )
    )
    return with_update_id(table.read())


def stream_daily_reject_rate(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag days on which a high percentage of task updates are missing a required value."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    table = lake.table("streamed", "reject_rate")
    run = Run(lake.checkpoint("reject_rate"), every)
    updates_df = read_raw_stream(source, TASK_UPDATES, files_per_batch)
    await_queries(jobs.start_reject_rate(updates_df, TASKS, table, run))
    return table.read()


def stream_tasks_awaiting_project(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Buffer each task until its project arrives, and report whether it is released or waiting."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    joiner = ParentChildJoiner(spark, lake.table("streamed", "tasks_by_project").path)
    tasks_df, projects_df = (
        to_silver(read_raw_stream(source, spec, files_per_batch), spec)
        for spec in (TASKS, PROJECTS)
    )
    run = Run(lake.checkpoint("tasks_by_project"), every)
    await_queries(joiner.start(tasks_df, "project_id", projects_df, run))
    released_df = joiner.released().selectExpr(
        "id", "project_id", "'released' AS state"
    )
    return released_df.union(
        joiner.waiting().selectExpr("id", "project_id", "'waiting' AS state")
    )

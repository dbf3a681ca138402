"""Intermediate results of the silver, gold and quality jobs, for debugging unexpected values."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import (
    DEPARTMENTS,
    EDUCATION_LEVELS,
    EMPLOYEES,
    PROJECTS,
    SALARY_HISTORY,
    TASKS,
)
from smeltery.functions.parsing import parse_truncated_integer
from smeltery.functions.text import ordinal_encode
from smeltery.lake import Lake, open_tables, read_silver_tables
from smeltery.operators import cleaning, frames, profiling
from smeltery.plans.gold import mart, reports
from smeltery.plans.silver.jobs import format_dates_as_strings
from smeltery.rules import Defaults, TableSpec
from smeltery.sources.exports import read_export


def _raw(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return open_tables(spark, data_dir).raw(spec)


def _fill_lists(raw: DataFrame, spec: TableSpec) -> DataFrame:
    lists_df = cleaning.normalize_missing(
        raw.select("id", *spec.defaults.lists), skip=["id"]
    )
    return cleaning.fill_defaults(lists_df, Defaults(lists=spec.defaults.lists))


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw salary history with the schema stored in its files."""
    return format_dates_as_strings(
        read_export(spark, open_tables(spark, data_dir).raw_path(SALARY_HISTORY))
    )


def scan_parquet_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw projects with their declared schema."""
    return format_dates_as_strings(_raw(spark, data_dir, PROJECTS))


def sink_partitioned_parquet(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the cleaned projects partitioned by status and year only, and read them back."""
    table = Lake.at(spark, lake_dir).table("silver", "projects_by_year")
    projects_df = open_tables(spark, data_dir).silver(PROJECTS)
    table.write(projects_df, PROJECTS.partition_columns("year"))
    return format_dates_as_strings(table.read().drop("received_at"))


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tasks with all missing-value placeholders replaced by null."""
    return cleaning.normalize_missing(_raw(spark, data_dir, TASKS))


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tasks with an ingestion timestamp."""
    return cleaning.add_processing_timestamp(_raw(spark, data_dir, TASKS))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tasks that have a value in every required column."""
    return cleaning.drop_incomplete_rows(_raw(spark, data_dir, TASKS), TASKS.required)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values with defaults in all tasks, including those dropped from silver."""
    return cleaning.fill_defaults(normalize_missing(spark, data_dir), TASKS.defaults)


def clean_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw project's technologies with null and blank elements removed."""
    return _fill_lists(_raw(spark, data_dir, PROJECTS), PROJECTS)


def fill_text_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw employee's skills and certifications, using the default for missing lists."""
    return _fill_lists(_raw(spark, data_dir, EMPLOYEES), EMPLOYEES)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the personal data and attendance columns from the raw employees."""
    return _raw(spark, data_dir, EMPLOYEES).drop(*EMPLOYEES.dropped)


def cast_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw projects' numeric columns to their silver types; failed casts become null."""
    typed_df = cleaning.cast_columns(_raw(spark, data_dir, PROJECTS), PROJECTS.casts)
    return typed_df.select("id", *PROJECTS.casts)


def date_partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and day parsed from each raw task's date string."""
    dates_df = _raw(spark, data_dir, TASKS).select("id", TASKS.date_column)
    return cleaning.add_date_parts(dates_df, TASKS.date_column, TASKS.date_parts)


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver departments with the prefixed column names used in joins."""
    departments_df = (
        open_tables(spark, data_dir).silver(DEPARTMENTS).drop("received_at")
    )
    return frames.prefix_columns(departments_df, "departments_")


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's budget and cost centre with the parsed amounts used in gold."""
    string_columns = ["budget", "cost_center"]
    amount_exprs = (
        f"{parse_truncated_integer(name)} AS {name}_amount" for name in string_columns
    )
    return (
        open_tables(spark, data_dir)
        .silver(DEPARTMENTS)
        .selectExpr("id", *string_columns, *amount_exprs)
    )


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver employee's education with its ordinal-encoded level."""
    level_expr = f"{ordinal_encode('education', EDUCATION_LEVELS)} AS education_level"
    return (
        open_tables(spark, data_dir)
        .silver(EMPLOYEES)
        .selectExpr("id", "education", level_expr)
    )


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join of silver employees and departments that the mart is defined on."""
    input_dfs = read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    return reports.join_departments(*(df.drop("received_at") for df in input_dfs))


def department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's sums, counts and means before any ratios are derived."""
    employees_df, departments_df = read_silver_tables(
        spark, data_dir, EMPLOYEES, DEPARTMENTS
    )
    return mart.aggregate_by_department(
        mart.aggregate_staff(employees_df), departments_df
    )


def distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct positions in each department."""
    return department_totals(spark, data_dir).select(*mart.KEY, "total_positions")


def budget_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart with its budget ratios, without writing anything."""
    return mart.with_budget_metrics(department_totals(spark, data_dir))


def order_by_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments sorted by headcount in descending order."""
    return mart.sort_by_headcount_desc(
        department_totals(spark, data_dir).select(*mart.KEY, "total_employees")
    )


def missing_count_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw employees."""
    return profiling.count_missing_values(_raw(spark, data_dir, EMPLOYEES))


def missing_count_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw projects whose list of technologies is null or empty."""
    return profiling.count_missing_values(
        _raw(spark, data_dir, PROJECTS).select(*PROJECTS.defaults.lists)
    )


def quality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each column of the raw tasks based on its missing-value rate."""
    return profiling.profile_missing_values(_raw(spark, data_dir, TASKS))

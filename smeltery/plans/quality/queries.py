"""Data quality reports on the six raw sources."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import EMPLOYEES, SALARY_HISTORY, SOURCES, TASKS
from smeltery.lake import Lake, open_tables
from smeltery.operators import profiling
from smeltery.operators.frames import prepend_literal_columns, union_all
from smeltery.plans.quality import report
from smeltery.plans.silver.jobs import ensure_export_path
from smeltery.session import run_concurrently
from smeltery.sources.workspace import Workspace


def _profile_sources(
    spark: SparkSession, data_dir: str, profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return union_all(
        prepend_literal_columns(profile(tables.raw(spec)), table_name=spec.name)
        for spec in SOURCES
    )


def data_quality_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return a report that flags each bronze export column by its missing-value rate."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    with Workspace(spark, "landing") as workspace:
        paths = run_concurrently(
            spark, lambda spec: ensure_export_path(source, spec, workspace), SOURCES
        )
        report.run_quality_job(paths, lake.quality_table)
    return lake.quality_table.read()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value report for the declared columns without writing it."""
    tables = open_tables(spark, data_dir)
    return report.missing_value_report(
        {spec.export: tables.raw(spec) for spec in SOURCES}
    )


def quality_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw columns flagged Green, Yellow and Red."""
    return report.count_columns_by_flag(quality_report(spark, data_dir))


def completeness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the overall completeness of the raw layer."""
    return report.compute_overall_completeness(quality_report(spark, data_dir))


def completeness_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completeness per source."""
    return report.compute_source_completeness(quality_report(spark, data_dir))


def worst_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the Red columns by remediation priority."""
    return report.rank_red_columns(quality_report(spark, data_dir))


def sampled_quality_report(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the missing-value report from a random sample of each source."""
    tables = open_tables(spark, data_dir)
    sample_reports = {
        spec.export: report.estimate_missing_from_sample(
            tables.raw(spec), tables.raw_path(spec), fraction, seed
        )
        for spec in SOURCES
    }
    return union_all(
        prepend_literal_columns(df, datasource=name)
        for name, df in sample_reports.items()
    )


def quality_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each task column's quality flag by creation month and alert when it worsens."""
    return report.compute_monthly_trend(
        open_tables(spark, data_dir).raw(TASKS), TASKS.date_column
    )


def quality_routing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write raw employee records partitioned by completeness flag and return per-record results."""
    table = Lake.at(spark, lake_dir).table("quality", "graded_employees")
    flagged_employees = profiling.flag_row_completeness(
        open_tables(spark, data_dir).raw(EMPLOYEES)
    )
    table.write(flagged_employees, ["flag"], rebalance=False)
    return table.read().selectExpr("id", "missing_columns", "missing_count", "flag")


def missing_value_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's missing-value representations and which ones are unrecognised."""
    return _profile_sources(spark, data_dir, profiling.gap_spellings)


def columns_missing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are missing in the same rows, which suggests a common cause."""
    return _profile_sources(spark, data_dir, profiling.gap_overlaps)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality to identify keys, categoricals and constants."""
    return _profile_sources(spark, data_dir, profiling.estimate_distinct)


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find skewed join keys in the tasks and salary history tables."""
    tables = open_tables(spark, data_dir)
    join_keys = {
        TASKS: ("project_id", "assigned_to"),
        SALARY_HISTORY: ("employee_id", "department_id"),
    }
    return union_all(
        prepend_literal_columns(
            profiling.find_frequent_values(tables.raw(spec), columns, share),
            table_name=spec.name,
        )
        for spec, columns in join_keys.items()
    )

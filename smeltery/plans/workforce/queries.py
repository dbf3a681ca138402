"""Workforce reports."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import DEPARTMENTS, EMPLOYEES
from smeltery.lake import open_tables, read_silver_tables
from smeltery.plans.workforce import reports


def manager_roster(
    spark: SparkSession, data_dir: str, employment_type: str = "Full-time"
) -> DataFrame:
    """List the managers with the given employment type."""
    return reports.filter_managers(
        open_tables(spark, data_dir).silver(EMPLOYEES), employment_type
    )


def unknown_value_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments for review by the percentage of rows with unknown position or education."""
    return reports.count_unknown_values(
        *read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def workforce_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the positions and education levels in each department."""
    return reports.summarize_composition(
        *read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def skills_and_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees with each skill and certification by department."""
    return reports.count_qualifications(
        *read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def experience_and_work_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return experience, workload and time-off metrics for each department."""
    return reports.summarize_work_life(
        *read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def top_performers_by_department(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` employees in each department by performance score."""
    return reports.get_top_performers(
        *read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS), k
    )

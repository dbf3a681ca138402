"""Reports on the organization's structure."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import DEPARTMENTS, EMPLOYEES, TASKS
from smeltery.lake import open_tables
from smeltery.plans.organization import structure


def department_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each department's reporting chain to its root and detect cycles."""
    tables = open_tables(spark, data_dir)
    return structure.build_reporting_chain(
        tables.silver(DEPARTMENTS), tables.raw(EMPLOYEES)
    )


def department_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and salary over each department and its descendants."""
    reporting_chain = department_reporting_chain(spark, data_dir)
    return structure.compute_subtree_totals(
        reporting_chain, open_tables(spark, data_dir).silver(EMPLOYEES)
    )


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employees connected by shared projects to identify isolated teams."""
    return structure.find_collaboration_groups(
        open_tables(spark, data_dir).silver(TASKS)
    )

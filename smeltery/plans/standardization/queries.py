"""Standardization and matching jobs."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import CLIENTS, DEPARTMENTS, EMPLOYEES
from smeltery.lake import Lake, open_tables, read_silver_tables
from smeltery.plans.standardization import identities
from smeltery.rules import TableSpec
from smeltery.session import run_concurrently


def client_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of client accounts whose names differ by at most one character."""
    return identities.find_matching_clients(
        open_tables(spark, data_dir).silver(CLIENTS)
    )


def client_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one company id to client accounts whose names match directly or transitively."""
    return identities.cluster_clients(open_tables(spark, data_dir).silver(CLIENTS))


def employee_identity_clusters(
    spark: SparkSession, data_dir: str, max_holders: int = 10
) -> DataFrame:
    """Assign one person id to employee ids that share an email or phone number."""
    return identities.cluster_employee_ids(
        open_tables(spark, data_dir).raw(EMPLOYEES), max_holders
    )


def employee_master_records(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    max_holders: int = 10,
) -> DataFrame:
    """Write one master record per person, along with the mapping of employee ids to person ids."""
    raw_df = open_tables(spark, data_dir).raw(EMPLOYEES)
    lake = Lake.at(spark, lake_dir)
    mapping_table = lake.table("master", "employee_ids")
    master_table = lake.table("master", "employees")
    mapping_table.write(
        identities.cluster_employee_ids(raw_df, max_holders).select("id", "person_id")
    )
    master_table.write(identities.build_master_records(raw_df, mapping_table.read()))
    return master_table.read()

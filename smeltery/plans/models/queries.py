"""ML jobs. Supervised jobs mark 20% of the labelled ids as a holdout set for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import CLIENTS, EMPLOYEES, PROJECTS, TASKS
from smeltery.lake import open_tables
from smeltery.plans.models import estimates


def salary_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute salaries that are null in the silver layer."""
    return estimates.estimate_salaries(open_tables(spark, data_dir).silver(EMPLOYEES))


def position_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unknown employee positions."""
    return estimates.predict_positions(open_tables(spark, data_dir).silver(EMPLOYEES))


def task_hours_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate actual task hours, which are missing for most tasks."""
    return estimates.estimate_hours(open_tables(spark, data_dir).silver(TASKS))


def project_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each project's final cost and whether it will exceed the budget."""
    return estimates.forecast_costs(open_tables(spark, data_dir).silver(PROJECTS))


def client_segments(spark: SparkSession, data_dir: str, segments: int = 3) -> DataFrame:
    """Cluster clients into segments by size and contract value."""
    return estimates.segment_clients(
        open_tables(spark, data_dir).silver(CLIENTS), segments
    )


def record_anomaly_scores(
    spark: SparkSession, data_dir: str, review_above: float = 3.0
) -> DataFrame:
    """Compute anomaly scores for employee records from pay, rating, experience and hours."""
    return estimates.score_employee_anomalies(
        open_tables(spark, data_dir).raw(EMPLOYEES), review_above
    )

"""Reports on the salary history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import EMPLOYEES, EXPORT_DATE, SALARY_HISTORY
from smeltery.lake import open_tables, read_silver_tables
from smeltery.plans.payroll import history


def _read_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).silver(SALARY_HISTORY)


def salary_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each employee's pay changes into validity periods with raise percentages."""
    return history.build_pay_periods(_read_salary_history(spark, data_dir))


def salary_reconciliation(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Reconcile employee salaries with the salary history and fill in missing values."""
    return history.reconcile_salaries(
        *read_silver_tables(spark, data_dir, EMPLOYEES, SALARY_HISTORY), day
    )


def monthly_payroll(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2015, 1, 1),
    last_month: date = EXPORT_DATE,
) -> DataFrame:
    """Reconstruct monthly headcount and payroll per department and currency."""
    return history.compute_monthly_payroll(
        salary_periods(spark, data_dir), first_month, last_month
    )


def salary_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find salary outliers per position and currency using the interquartile range (IQR)."""
    return history.find_salary_outliers(_read_salary_history(spark, data_dir), factor)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pay band of each position and currency."""
    return history.compute_pay_bands(_read_salary_history(spark, data_dir))

"""Reports on projects, tasks and clients."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import (
    CLIENTS,
    DEPARTMENTS,
    EMPLOYEES,
    EXPORT_DATE,
    PROJECTS,
    SALARY_HISTORY,
    TASKS,
)
from smeltery.lake import open_tables, read_silver_tables
from smeltery.plans.projects import reports


def task_effort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and average the estimated and actual hours across all tasks."""
    return reports.summarize_effort(open_tables(spark, data_dir).silver(TASKS))


def project_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize project budget, cost, milestones and quality per department and status."""
    return reports.summarize_portfolio(open_tables(spark, data_dir).silver(PROJECTS))


def project_task_progress(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DATE
) -> DataFrame:
    """Report task completion and overdue task counts per project."""
    return reports.summarize_task_progress(
        *read_silver_tables(spark, data_dir, PROJECTS, TASKS), day
    )


def employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's declared project count with their task assignments."""
    return reports.summarize_workload(
        *read_silver_tables(spark, data_dir, EMPLOYEES, TASKS)
    )


def project_labour_cost(
    spark: SparkSession, data_dir: str, hours_per_month: float = 160.0
) -> DataFrame:
    """Compute labour cost per project from task hours and point-in-time salaries."""
    tasks, history = read_silver_tables(spark, data_dir, TASKS, SALARY_HISTORY)
    return reports.compute_labour_cost(tasks, history, hours_per_month)


def account_manager_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account manager's clients, contract value at risk and projects."""
    return reports.summarize_manager_accounts(
        *read_silver_tables(spark, data_dir, CLIENTS, PROJECTS)
    )


def technology_stack_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify project technologies missing from the department's tech stack or employee skills."""
    return reports.find_tech_stack_gaps(
        *read_silver_tables(spark, data_dir, PROJECTS, DEPARTMENTS, EMPLOYEES)
    )

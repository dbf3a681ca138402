"""Queries that build the gold tables and their reports."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.company import DEPARTMENTS, EMPLOYEES
from smeltery.lake import Lake, open_tables, read_silver_tables
from smeltery.plans.gold import mart, reports
from smeltery.plans.silver.jobs import ensure_silver
from smeltery.session import run_concurrently


def _build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart.department_analytics(
        *read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def gold_department_analytics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the department mart from stored silver tables and return it by descending headcount."""
    source = open_tables(spark, data_dir)
    lake = Lake.at(spark, lake_dir)
    silver_tables = run_concurrently(
        spark, lambda spec: ensure_silver(source, lake, spec), [EMPLOYEES, DEPARTMENTS]
    )
    mart.run_gold_job(*silver_tables, lake.gold_table)
    return mart.sort_by_headcount_desc(lake.gold_table.read())


def gold_budget_counted_once(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the gold budget utilization table, counting each budget only once."""
    table = Lake.at(spark, lake_dir).table("gold", "department_budgets")
    table.write(
        mart.department_budgets(
            *read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
        )
    )
    return table.read()


def hire_year_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the mart's company-wide measures by region, department and hire year."""
    return mart.drill_down_by_hire_year(
        *read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def employee_department_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each employee with department attributes and typed measures, for ad hoc analysis."""
    return reports.build_employee_details(
        *read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )


def org_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the mart into company-wide KPIs."""
    return reports.summarize_company_kpis(_build_mart(spark, data_dir))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regions by size, budget share and performance."""
    return reports.compare_regions(_build_mart(spark, data_dir))


def department_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by performance, budget, salary and budget per employee."""
    return reports.rank_departments(_build_mart(spark, data_dir))


def department_health(
    spark: SparkSession, data_dir: str, threshold_pct: float = 90.0
) -> DataFrame:
    """Flag departments whose salary cost approaches or exceeds their budget."""
    employees, departments = read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    return reports.flag_budget_health(employees, departments, threshold_pct)

"""Management reports built from the department mart and its source tables."""

from pyspark.sql import DataFrame

from smeltery.company import EDUCATION_LEVELS
from smeltery.functions.measures import percent
from smeltery.functions.parsing import parse_truncated_integer
from smeltery.functions.sql import literal, named_columns
from smeltery.functions.text import ordinal_encode
from smeltery.operators.frames import prefix_columns, with_expressions
from smeltery.operators.joins import skewed_lookup
from smeltery.operators.ranking import with_ranks
from smeltery.plans.gold.mart import KEY
from smeltery.sources.workspace import materialize


def _with_percent_of_total(df: DataFrame, **columns: str) -> DataFrame:
    """Add a percent-of-total column for each ``name=source_column``. ``df`` is read twice."""
    sums = ", ".join(
        f"sum(double({column})) AS {column}" for column in columns.values()
    )
    with_totals = df.withColumn("_sums", df.selectExpr(f"struct({sums})").scalar())
    shares = {
        name: percent(column, f"_sums.{column}") for name, column in columns.items()
    }
    return with_expressions(with_totals, **shares).drop("_sums")


def summarize_company_kpis(mart: DataFrame) -> DataFrame:
    """Aggregate the mart into one row of company-wide totals, ratios and min/max values."""
    return mart.agg(
        *named_columns(
            departments="count(*)",
            regions="count(DISTINCT region)",
            total_budget="try_sum(total_budget)",
            total_salary_cost="sum(total_salary_cost)",
            total_employees="sum(total_employees)",
            total_projects="sum(total_projects)",
            projects_per_employee="try_divide(sum(total_projects), sum(total_employees))",
            salary_budget_pct=percent(
                "sum(total_salary_cost)", "try_sum(total_budget)"
            ),
            min_performance="min(avg_performance)",
            max_performance="max(avg_performance)",
            min_budget_per_employee="min(budget_per_employee)",
            max_budget_per_employee="max(budget_per_employee)",
        )
    )


def compare_regions(mart: DataFrame) -> DataFrame:
    """Return each region's department count, headcount and budget shares, and performance.

    Performance is the unweighted mean of the department averages.
    """
    regions = mart.groupBy("region").agg(
        *named_columns(
            departments="count(*)",
            total_employees="sum(total_employees)",
            total_budget="try_sum(total_budget)",
            avg_performance="avg(avg_performance)",
        )
    )
    shares = {
        "employee_share_pct": "total_employees",
        "budget_share_pct": "total_budget",
    }
    return _with_percent_of_total(materialize(regions, "regions"), **shares).selectExpr(
        "region",
        "departments",
        "total_employees",
        "total_budget",
        *shares,
        "avg_performance",
    )


def rank_departments(mart: DataFrame) -> DataFrame:
    """Return each department's company-wide ranks and shares, with a top-five performance flag."""
    ranks = {
        "performance_rank": "avg_performance",
        "budget_rank": "total_budget",
        "salary_rank": "avg_salary",
        "budget_per_employee_rank": "budget_per_employee",
    }
    shares = {"budget_share_pct": "total_budget", "project_share_pct": "total_projects"}
    ranked = with_ranks(
        _with_percent_of_total(materialize(mart, "mart"), **shares), **ranks
    )
    return ranked.selectExpr(
        *KEY,
        *ranks,
        *shares,
        "try_divide(total_projects, total_employees) AS projects_per_employee",
        "performance_rank <= 5 AS top_five",
    )


def flag_budget_health(
    employees: DataFrame, departments: DataFrame, threshold_pct: float
) -> DataFrame:
    """Flag each department by comparing its salary cost to its own budget.

    Red is over budget, Yellow is at or above the threshold, and Gray means the two cannot be
    compared.
    """
    budgets = departments.groupBy(*named_columns(department_id="id")).agg(
        *named_columns(budget=f"max({parse_truncated_integer('budget')})")
    )
    costs = employees.groupBy("department_id").agg(
        *named_columns(salary_cost="sum(salary)")
    )
    utilization = with_expressions(
        budgets.join(costs, "department_id", "left"),
        salary_budget_pct=f"IF(budget > 0, {percent('salary_cost', 'budget')}, NULL)",
    )
    return with_expressions(
        utilization,
        flag=f"""CASE
            WHEN salary_budget_pct IS NULL THEN 'Gray'
            WHEN salary_cost > budget THEN 'Red'
            WHEN salary_budget_pct >= {literal(threshold_pct)} THEN 'Yellow'
            ELSE 'Green' END""",
    )


def join_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Inner join employees to all matching department rows, prefixing the department columns."""
    join_key = "department_id"
    prefixed = prefix_columns(departments, "departments_").withColumnRenamed(
        "departments_id", join_key
    )
    return skewed_lookup(employees, prefixed, join_key, "inner")


def build_employee_details(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return employees with department attributes, numeric measures and ordinal education level."""
    staff = employees.selectExpr(
        "id",
        "department_id",
        "position",
        "double(salary) AS salary",
        "double(performance_score) AS performance_score",
        "projects_assigned",
        f"{ordinal_encode('education', EDUCATION_LEVELS)} AS education",
    )
    attributes = departments.selectExpr(
        "id",
        "name",
        "region",
        "location",
        "manager_id",
        f"{parse_truncated_integer('budget')} AS budget",
        f"{parse_truncated_integer('cost_center')} AS cost_center",
    )
    return join_departments(staff, attributes)

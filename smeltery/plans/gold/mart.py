"""Headcount, salary cost, performance and budget utilization per department.

The mart is defined over the inner join of employees and departments on department id, so a budget
counts once per employee and duplicate department rows fan out their employees. The row-level join
is never computed: both sides are pre-aggregated and their totals multiplied. Shuffle size therefore
scales with the number of departments rather than employees, regardless of skew.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from smeltery.functions.measures import percent
from smeltery.functions.parsing import parse_truncated_integer
from smeltery.functions.sql import named_columns
from smeltery.operators.cleaning import add_processing_timestamp
from smeltery.operators.frames import union_all, with_expressions
from smeltery.operators.joins import broadcast_if_small, lookup, skewed_lookup
from smeltery.operators.merging import replace_keys
from smeltery.sources import folders
from smeltery.sources.tables import RowCounts, StoredTable
from smeltery.sources.workspace import Workspace

log = logging.getLogger(__name__)

KEY = ("region", "department_id", "department_name")
PARTITION_COLUMNS = ("region", "required_review_department_cost", "department_name")

# Employee aggregates per department and position. All are additive, so they can be rolled up.
STAFF_AGGREGATES = {
    "employees": "count(*)",
    "salaries": "count(salary)",
    "salary": "sum(double(salary))",
    "performance": "sum(double(performance_score))",
    "projects": "sum(projects_assigned)",
}

_MEASURES = {
    "total_budget": "try_cast(sum(budget * employees) AS bigint)",
    "total_cost_center": "try_cast(sum(cost_center * employees) AS bigint)",
    "total_employees": "sum(copies * employees)",
    "total_positions": "count(DISTINCT position)",
    "total_salary_cost": "sum(copies * salary)",
    "avg_salary": "try_divide(sum(copies * salary), sum(copies * salaries))",
    "avg_performance": "sum(copies * performance) / sum(copies * employees)",
    "total_projects": "sum(copies * projects)",
}


def aggregate_staff(employees: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate silver employees by department, position and any ``extra_keys``."""
    return employees.groupBy("department_id", "position", *extra_keys).agg(
        *named_columns(**STAFF_AGGREGATES)
    )


def _with_departments(staff: DataFrame, departments: DataFrame) -> DataFrame:
    keys = named_columns(region="region", department_id="id", department_name="name")
    department_totals = departments.groupBy(*keys).agg(
        *named_columns(
            copies="count(*)",
            budget=f"sum(CAST({parse_truncated_integer('budget')} AS decimal(19)))",
            cost_center=f"sum(CAST({parse_truncated_integer('cost_center')} AS decimal(19)))",
        )
    )
    return lookup(staff, department_totals, "department_id", "inner")


def aggregate_by_department(
    staff: DataFrame, departments: DataFrame, /, **extra_measures: str
) -> DataFrame:
    """Roll up staff totals to department sums, counts, averages and any ``extra_measures``."""
    # Each department has one row per position here, so a plain count avoids a distinct shuffle.
    measures = {**_MEASURES, "total_positions": "count(position)", **extra_measures}
    return (
        _with_departments(staff, departments)
        .groupBy(*KEY)
        .agg(*named_columns(**measures))
    )


def with_budget_metrics(
    totals: DataFrame,
    budget: str = "total_budget",
    cost_center: str = "total_cost_center",
) -> DataFrame:
    """Add the remaining budget, an over-budget flag and three ratios rounded half up."""
    available = f"try_subtract({budget}, {cost_center})"
    return with_expressions(
        totals,
        budget_available=available,
        required_review_department_cost=f"{available} < 0",
        salary_budget_ratio=f"round({percent('total_salary_cost', budget)}, 2)",
        budget_per_employee=f"round({budget} / total_employees, 2)",
        cost_center_per_employee=f"round({cost_center} / total_employees, 2)",
    )


def build_mart_from_totals(
    staff: DataFrame, departments: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build mart rows for the departments in the output of :func:`aggregate_staff`."""
    totals = aggregate_by_department(staff, departments)
    return add_processing_timestamp(
        with_budget_metrics(totals), "gold_processed_at", as_of
    )


def department_analytics(
    employees: DataFrame, departments: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build the mart from silver rows, counting each department's budget once per employee.

    Use :func:`department_budgets` to count each budget only once. If a cost center is a code rather
    than an amount, the metrics derived from it are null.
    """
    return build_mart_from_totals(aggregate_staff(employees), departments, as_of)


def run_gold_job(
    employees: StoredTable,
    departments: StoredTable,
    target: StoredTable,
    as_of: datetime | None = None,
) -> RowCounts:
    """Rebuild the mart from the stored silver tables and overwrite ``target``."""
    for source in (employees, departments):
        folders.require_disjoint_paths(target.spark, source.path, target.path)
    notes = {"sources": [employees.mark, departments.mark]}
    rows = department_analytics(employees.read(), departments.read(), as_of)
    counts = RowCounts(
        employees.row_count(),
        target.write(rows, PARTITION_COLUMNS, notes=notes).written,
    )
    log.info("department mart: %d rows from %d employees", counts.written, counts.read)
    return counts


def update_mart(
    employees: StoredTable, departments: StoredTable, target: StoredTable
) -> None:
    """Incrementally refresh the mart to match a full rebuild, recomputing only changed departments.

    The mart records the last processed version of each silver table, and their journals list the
    departments changed since then by any job. Falls back to a full rebuild if the change history is
    unavailable (for example after a full silver load) or the mart does not exist yet.
    """
    target.recover()
    sources = (employees, departments)
    current_versions = [source.mark for source in sources]
    processed_versions = target.notes.get("sources") if target.is_complete() else None
    journals = [None]
    if processed_versions and all(source.generation for source in sources):
        states = zip(sources, processed_versions, current_versions, strict=True)
        journals = [
            source.changes_since(processed)
            for source, processed, current in states
            if processed != current
        ]
    if any(journal is None for journal in journals):
        run_gold_job(employees, departments, target)
    elif journals:
        changed_keys = union_all(journal.toDF("department_id") for journal in journals)
        with Workspace(target.spark, "mart") as workspace:
            join_keys = broadcast_if_small(changed_keys)
            staff = skewed_lookup(
                employees.read(), join_keys, "department_id", "left_semi"
            )
            rows = workspace.save(department_analytics(staff, departments.read())).rows
            replace_keys(
                target, changed_keys, rows, notes={"sources": current_versions}
            )


def sort_by_headcount_desc(mart: DataFrame) -> DataFrame:
    """Sort the mart by descending headcount. Breaking ties by key spreads them across tasks."""
    return mart.orderBy(mart["total_employees"].desc(), *KEY)


def drill_down_by_hire_year(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute mart measures at each ``level``: 0 company, 1 region, 2 department, 3 hire year."""
    staff = aggregate_staff(
        employees.withColumnRenamed("year_hire_date", "hire_year"), "hire_year"
    )
    columns = [*KEY, "hire_year"]
    measures = {
        name: sql for name, sql in _MEASURES.items() if name != "total_cost_center"
    }
    level = "int(3 - grouping(region) - grouping(department_id) - grouping(hire_year))"
    totals = (
        _with_departments(staff, departments)
        .groupingSets([[], ["region"], list(KEY), columns], *columns)
        .agg(*named_columns(level=level, **measures))
    )
    count_columns = ["total_employees", "total_positions"]
    return totals.selectExpr(
        "level", *columns, *dict.fromkeys([*count_columns, *measures])
    )


def department_budgets(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute budget metrics for each department with employees, counting its budget once.

    Duplicate ids are collapsed to the maximum of each attribute, which prevents join fan-out.
    """
    budgets = departments.groupBy(*named_columns(department_id="id")).agg(
        *named_columns(
            department_name="max(name)",
            region="max(region)",
            budget=f"max({parse_truncated_integer('budget')})",
            cost_center=f"max({parse_truncated_integer('cost_center')})",
        )
    )
    staff = employees.groupBy("department_id").agg(
        *named_columns(
            total_employees="count(*)", total_salary_cost="sum(double(salary))"
        )
    )
    return with_budget_metrics(
        budgets.join(staff, "department_id"), "budget", "cost_center"
    )

"""Workforce reports on silver employees.

Department-level reports include only departments that exist in silver. Employees are aggregated
before the join to departments, so the join processes only one row per department.
"""

from pyspark.sql import DataFrame

from smeltery.company import EDUCATION_LEVELS
from smeltery.functions.measures import percent
from smeltery.functions.parsing import parse_string_list
from smeltery.functions.sql import literal, named_columns
from smeltery.functions.text import ordinal_encode
from smeltery.operators.frames import with_expressions
from smeltery.operators.joins import select_distinct_keys, lookup, filter_by_parent
from smeltery.operators.ranking import top_k_per_group, with_ranks
from smeltery.rules import UNKNOWN
from smeltery.sources.workspace import materialize

_EDUCATION_LEVEL_EXPR = ordinal_encode("education", EDUCATION_LEVELS)


def _aggregate_by_department(
    rows: DataFrame, departments: DataFrame, /, **measures: str
) -> DataFrame:
    totals_df = rows.groupBy("department_id").agg(*named_columns(**measures))
    # Both sides are already aggregated by the join key, so a plain join can reuse their shuffles.
    return totals_df.join(
        select_distinct_keys(departments, "department_id"), "department_id", "left_semi"
    )


def filter_managers(employees: DataFrame, employment_type: str) -> DataFrame:
    """Return the managers whose employment type exactly matches ``employment_type``."""
    managers_df = employees.filter(
        f"is_manager AND employment_type = {literal(employment_type)}"
    )
    return managers_df.selectExpr(
        "id", "department_id", "position", "work_location", "hire_date", "salary"
    )


def count_unknown_values(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Count rows with unknown position or education per department, ranked by percentage."""
    unknown_position_expr = f"position = {literal(UNKNOWN)}"
    unknown_education_expr = f"{_EDUCATION_LEVEL_EXPR} = 0"
    counts_df = _aggregate_by_department(
        employees,
        departments,
        employees="count(*)",
        unknown_positions=f"count_if({unknown_position_expr})",
        unknown_education=f"count_if({unknown_education_expr})",
        affected=f"count_if({unknown_position_expr} OR {unknown_education_expr})",
    )
    percentages_df = with_expressions(
        counts_df,
        affected_pct=percent("affected", "employees"),
        needs_review="affected > 0",
    )
    return with_ranks(
        materialize(percentages_df, "unknowns"), review_priority="affected_pct"
    )


def summarize_composition(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return each department's positions, degrees, and min, max and mean education level."""
    counts_df = employees.groupBy("department_id", "position", "education").count()
    return _aggregate_by_department(
        counts_df,
        departments,
        employees="sum(count)",
        positions="sort_array(collect_set(position))",
        educations="sort_array(collect_set(education))",
        min_level=f"min({_EDUCATION_LEVEL_EXPR})",
        max_level=f"max({_EDUCATION_LEVEL_EXPR})",
        avg_level=f"sum(count * {_EDUCATION_LEVEL_EXPR}) / sum(count)",
    )


def count_qualifications(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the employee count and percentage for each skill and certification by department."""
    qualifications_df = employees.selectExpr(
        "department_id",
        "id",
        "stack(2, 'skill', skills, 'certification', certifications) AS (kind, list)",
    )
    holder_counts_df = (
        qualifications_df.selectExpr(
            "department_id",
            "id",
            "kind",
            f"explode({parse_string_list('list')}) AS entry",
        )
        .groupBy("department_id", "kind", "entry")
        .agg(*named_columns(holders="count(DISTINCT id)"))
    )
    headcounts_df = _aggregate_by_department(
        employees, departments, people="count(DISTINCT id)"
    )
    joined_df = lookup(holder_counts_df, headcounts_df, "department_id", "inner")
    return with_expressions(joined_df, holder_pct=percent("holders", "people")).drop(
        "people"
    )


def summarize_work_life(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Average experience, projects, overtime and vacation by department, including imputed zeros."""
    metric_columns = (
        "years_experience",
        "projects_assigned",
        "overtime_hours",
        "vacation_days_used",
        "vacation_days_remaining",
    )
    used_days_expr = "sum(vacation_days_used)"
    remaining_days_expr = "sum(vacation_days_remaining)"
    return _aggregate_by_department(
        employees,
        departments,
        employees="count(*)",
        **{f"avg_{name}": f"avg({name})" for name in metric_columns},
        vacation_used_pct=percent(
            used_days_expr, f"{used_days_expr} + {remaining_days_expr}"
        ),
    )


def get_top_performers(
    employees: DataFrame, departments: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` performers per department, ignoring imputed and out-of-range scores."""
    scores_df = (
        employees.filter("performance_score > 0 AND performance_score <= 5")
        .groupBy("department_id", "id")
        .agg(*named_columns(performance_score="max(performance_score)"))
    )
    top_performers_df = top_k_per_group(
        scores_df, "department_id", "performance_score DESC, id", k, "place"
    )
    return filter_by_parent(top_performers_df, "department_id", departments).selectExpr(
        "department_id", "place", "id AS employee_id", "performance_score"
    )

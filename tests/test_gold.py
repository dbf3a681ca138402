"""Tests for the department mart, using inputs small enough to verify the metrics by hand."""

from datetime import datetime

import pytest

from smeltery.company import DEPARTMENTS, EMPLOYEES
from smeltery.lake import read_silver_tables
from smeltery.plans.gold import mart, queries
from tests.support import add_extracts, data_files, make_department, make_employee, rows


@pytest.fixture
def company(tmp_path) -> str:
    departments = [
        make_department("d1", budget="100.9", cost_center="CC12"),
        make_department("d2", budget="N/A", cost_center="5"),
        make_department("d2", budget="N/A", cost_center="5"),
        make_department("unstaffed", budget="1"),
    ]
    employees = [
        make_employee(
            "e1",
            salary=30,
            performance_score=3.0,
            position="Analyst",
            projects_assigned=2,
        ),
        make_employee("e2", salary=60, performance_score=3.0, position="Analyst"),
        make_employee("e3"),
        make_employee("e4", "d2", salary=7),
        make_employee("orphan", "nowhere", salary=1),
        make_employee("N/A", salary=1),
    ]
    return add_extracts(tmp_path / "in", departments=departments, employees=employees)


@pytest.mark.usefixtures("either_ansi_mode")
def test_mart_sums_budget_per_employee_and_fans_out_on_duplicate_departments(
    spark, company
):
    inputs = read_silver_tables(spark, company, EMPLOYEES, DEPARTMENTS)
    mart_df = mart.department_analytics(*inputs, as_of=datetime(2025, 1, 1))
    assert rows(mart_df.drop("region", "department_name", "gold_processed_at")) == [
        ("d1", 300, None, 3, 2, 90.0, 45.0, 2.0, 2, None, None, 30.0, 100.0, None),
        ("d2", 0, 10, 2, 1, 14.0, 7.0, 0.0, 0, -10, True, None, 0.0, 5.0),
    ]
    assert set(rows(mart_df, "string(gold_processed_at)")) == {("2025-01-01 00:00:00",)}


def test_budget_table_counts_each_budget_and_employee_once(spark, company):
    budgets_df = queries.gold_budget_counted_once(spark, company)
    metrics = rows(
        budgets_df, "department_id", "budget", "total_employees", "budget_per_employee"
    )
    assert metrics == [("d1", 100, 3, 33.33), ("d2", 0, 1, 0.0)]


def test_budget_metrics_round_half_up(spark):
    totals_df = spark.sql(
        "SELECT 23D AS total_salary_cost, 160L AS total_budget, 1L AS total_cost_center, "
        "8L AS total_employees"
    )
    ratios = rows(
        mart.with_budget_metrics(totals_df),
        "salary_budget_ratio",
        "cost_center_per_employee",
    )
    assert ratios == [(14.38, 0.13)]


def test_health_flag_is_yellow_at_threshold(spark, company):
    def get_flags(threshold_pct: float) -> list[str]:
        health_df = queries.department_health(spark, company, threshold_pct)
        return [flag for _, flag in rows(health_df, "department_id", "flag")]

    assert get_flags(90) == ["Yellow", "Gray", "Gray"]
    assert get_flags(90.1) == ["Green", "Gray", "Gray"]


@pytest.mark.usefixtures("either_ansi_mode")
def test_total_budget_is_null_on_bigint_overflow(spark, tmp_path):
    employees = [make_employee("e1"), make_employee("e2")]
    data_dir = add_extracts(
        tmp_path,
        departments=[make_department("d1", budget=str(2**62))],
        employees=employees,
    )
    mart_df = mart.department_analytics(
        *read_silver_tables(spark, data_dir, EMPLOYEES, DEPARTMENTS)
    )
    assert rows(mart_df, "total_budget", "total_employees") == [(None, 2)]


def test_stored_mart_is_partitioned_and_returned_by_descending_headcount(
    spark, company, tmp_path
):
    mart_df = queries.gold_department_analytics(spark, company, str(tmp_path / "lake"))
    assert [row.total_employees for row in mart_df.collect()] == [3, 2]
    assert dict(mart_df.dtypes)["required_review_department_cost"] == "boolean"
    files = data_files(tmp_path / "lake/gold/department_analytics")
    assert {file.rpartition("/")[0] for file in files} == {
        f"region=North/required_review_department_cost={review}/department_name={name}"
        for review, name in (("__HIVE_DEFAULT_PARTITION__", "d1"), ("true", "d2"))
    }

"""Test payroll, project and workforce reports on synthetic data against hand-computed values."""

from datetime import date, datetime

import pytest

from smeltery.catalog import QUERIES
from tests.support import (
    add_extracts,
    assert_same_rows,
    make_client,
    make_department,
    make_employee,
    make_pay_change,
    make_project,
    rows,
    run_checks_concurrently,
    make_task,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
RAISE_DATE = date(2024, 2, 16)

# Complete expected output of each report.
EXPECTED = {
    "salary_periods": [
        ("ann", JANUARY, RAISE_DATE, "d1", 1600, "EUR", None, None),
        ("ann", RAISE_DATE, None, "d1", 2000, "EUR", 1600, 25.0),
        ("bob", FEBRUARY, None, "d1", 1700, "EUR", None, None),
        ("cy", MARCH, None, "d2", 90_000, "EUR", None, None),
    ],
    "salary_reconciliation": [
        ("ann", 2000, 2000, RAISE_DATE, "match", 2000),
        ("bob", None, 1700, FEBRUARY, "recovered", 1700),
        ("cy", 900, 90_000, MARCH, "mismatch", 900),
    ],
    "monthly_payroll": [
        (JANUARY, "d1", "EUR", 1, 1600),
        (FEBRUARY, "d1", "EUR", 2, 1600 + 1700),
        (MARCH, "d1", "EUR", 2, 2000 + 1700),
        (MARCH, "d2", "EUR", 1, 90_000),
    ],
    "salary_outliers": [
        ("cy 2024-03-01", "cy", "Unknown", "EUR", 90_000, 1600, 2000, "high")
    ],
    "approx_salary_quantiles": [
        ("Unknown", "EUR", 4, 1600, 1600, 1700, 90_000, 90_000, 90_000)
    ],
    "task_effort_totals": [(3, 30, 10.0, 12, 4.0)],
    "project_portfolio": [("d1", "Completed", 2, 400.0, 1, 1, 150.0, 75.0, 4.0, 0.5)],
    "project_task_progress": [
        ("p1", 3, 1, 1, 1, 2, 30, 12, 100 / 3),
        ("p2", 0, 0, 0, 0, 0, 0, 0, None),
    ],
    "employee_workload": [
        ("ann", 3, 1, 2, 1, 16, -2),
        ("bob", 0, 1, 1, 1, 4, 1),
        ("cy", *[0] * 6),
    ],
    # Ann: 12 actual hours at 1600 / 160, 16 estimated at 2000 / 160. Bob had no salary yet.
    "project_labour_cost": [
        ("p1", "EUR", 2, 28, 120.0 + 200.0),
        ("p1", None, 1, 4, None),
    ],
    "account_manager_portfolio": [("e1", 2, 1200, 250.0, 2, 400.0, 1)],
    "technology_stack_gaps": [("d1", "Go", 2, True, 2), ("d1", "Zig", 1, False, 0)],
    "manager_roster": [("ann", "d1", "Lead", "Unknown", "2020-01-01", 2000)],
    "unknown_value_monitor": [
        ("d1", 2, 1, 0, 1, 50.0, True, 2),
        ("d2", 1, 0, 1, 1, 100.0, True, 1),
    ],
    "workforce_composition": [
        ("d1", 2, ["Lead", "Unknown"], ["High School", "PhD"], 1, 5, 3.0),
        ("d2", 1, ["Clerk"], ["Other"], 0, 0, 0.0),
    ],
    "skills_and_certifications": [
        ("d1", "skill", "Go", 2, 100.0),
        ("d1", "skill", "SQL", 1, 50.0),
        ("d2", "certification", "First aid", 1, 100.0),
    ],
    "experience_and_work_life": [
        ("d1", 2, 5.0, 1.5, 3.0, 2.5, 7.5, 25.0),
        ("d2", 1, 0.0, 0.0, 0.0, 0.0, 0.0, None),
    ],
    "top_performers_by_department": [("d1", 1, "bob", 4.5), ("d1", 2, "ann", 3.0)],
}
PARAMETERS = {
    "monthly_payroll": {"first_month": date(2023, 12, 1), "last_month": MARCH}
}


@pytest.fixture(scope="module")
def company(tmp_path_factory) -> str:
    ann = {
        "position": "Lead",
        "is_manager": True,
        "skills": '["Go", "SQL"]',
        "salary": 2000,
    }
    ann |= {"years_experience": 10, "projects_assigned": 3, "overtime_hours": 6}
    bob = {
        "education": "High School",
        "skills": '["Go", "Go"]',
        "vacation_days_remaining": 15,
    }
    cy = {"position": "Clerk", "education": "Other", "certifications": '["First aid"]'}
    metrics = {"actual_cost": 150.0, "quality_score": 4.0, "resource_utilization": 0.5}
    milestones = {"milestones_completed": 3, "total_milestones": 4}
    overdue = {"created_date": "2024-02-16", "due_date": "2024-03-01"}
    return add_extracts(
        tmp_path_factory.mktemp("company"),
        departments=[make_department("d2"), make_department("d1", tech_stack="['Go']")],
        employees=[
            make_employee("cy", "d2", **cy, salary=900, performance_score=7.0),
            make_employee("ann", **ann, performance_score=3.0, vacation_days_used=5),
            make_employee("bob", **bob, performance_score=4.5),
        ],
        salary_history=[
            make_pay_change("ann", "2024-01-01", 1600),
            make_pay_change("ann", "2024-02-16", 2000),
            make_pay_change("bob", "2024-02-01", 1700),
            make_pay_change("cy", "2024-03-01", 90_000, "d2"),
        ],
        client_accounts=[
            make_client("c1", contract_value="1000", churn_risk_score="0.25"),
            make_client("c2", contract_value="200"),
        ],
        projects=[
            make_project(
                "p1",
                status="Completed",
                budget=100,
                technologies=["Go", "Zig"],
                **metrics,
            ),
            make_project(
                "p2", status="Completed", budget=300, technologies=["Go"], **milestones
            ),
        ],
        tasks=[
            make_task(
                "t1", "p1", "ann", status="Done", estimated_hours=10, actual_hours=12
            ),
            make_task("t2", "p1", "ann", estimated_hours=16, **overdue),
            make_task("t3", "p1", "bob", estimated_hours=4),
        ],
    )


@pytest.fixture(scope="module")
def reports(request, spark, company):
    def run_report(name: str) -> list:
        return QUERIES[name](spark, company, **PARAMETERS.get(name, {})).collect()

    yield from run_checks_concurrently(request, run_report)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert_same_rows(reports[name].result(), EXPECTED[name])


def test_ingestion_timestamp_is_run_time_for_all_rows(spark, company):
    start_time = datetime.now()
    ((received_at,),) = set(
        rows(QUERIES["stamp_ingestion"](spark, company), "received_at")
    )
    assert start_time <= received_at <= datetime.now()


def test_departments_are_sorted_by_headcount_descending(spark, test_data):
    departments = QUERIES["order_by_headcount"](
        spark, str(test_data / "sf0.01")
    ).collect()
    headcounts = [row.total_employees for row in departments]
    assert len(set(headcounts)) > 5 and headcounts == sorted(headcounts, reverse=True)

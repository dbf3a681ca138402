"""Test that data quality checks persist failing rows and overwrite them on rerun."""

import pytest

from smeltery.company import EMPLOYEES
from smeltery.lake import Lake
from smeltery.plans.integrity import queries as integrity
from smeltery.plans.quality.queries import quality_routing
from smeltery.plans.silver.queries import rejected_rows_quarantine
from tests.support import (
    RAW_COLUMNS,
    add_extracts,
    data_files,
    make_department,
    make_employee,
    rows,
    make_task,
)


@pytest.fixture
def company(tmp_path) -> str:
    defaults = {
        name: "x" if dtype == "string" else None
        for name, dtype in EMPLOYEES.columns.items()
    }
    tables = {
        **{name: [] for name in RAW_COLUMNS},
        "departments": [
            make_department("d1"),
            make_department("d1"),
            make_department("dropped", manager_id=""),
        ],
        "employees": [
            {
                **defaults,
                **make_employee("e1", salary=-5, sick_days=0, performance_score=9.0),
            },
            make_employee("e2", "dropped"),
            make_employee("e3", "nowhere"),
            make_employee("N/A", education=" "),
        ],
        "client_accounts": [{"id": "c1", "account_manager_id": "e1"}],
        "projects": [{"id": "p1", "department_id": "d1", "client_id": "c1"}],
        "tasks": [make_task("t1"), make_task("t2", "nowhere", "e2")],
    }
    return add_extracts(tmp_path / "in", **tables)


@pytest.fixture
def run_twice(spark, company, tmp_path):
    def run(query) -> Lake:
        lake = Lake(spark, str(tmp_path / "lake"))
        for _ in range(2):
            query(spark, company, lake.root)
        return lake

    return run


def list_partition_folders(table) -> set[str]:
    return {file.partition("/")[0] for file in data_files(table.path)}


def test_quarantine_preserves_raw_values(run_twice):
    rejected_df = (
        run_twice(rejected_rows_quarantine)
        .table("quarantine", "rejected_employees")
        .read()
    )
    assert rows(rejected_df, "id", "education", "missing_columns") == [
        ("N/A", " ", ["education", "id"])
    ]


def test_foreign_key_check_partitions_rows_by_parent_state(run_twice):
    table = run_twice(integrity.foreign_key_check).table(
        "integrity", "employees_by_department_id"
    )
    states = [("e1", "valid"), ("e2", "rejected"), ("e3", "absent")]
    assert rows(table.read(), "id", "parent_state") == states
    assert list_partition_folders(table) == {
        f"parent_state={state}" for _, state in states
    }


def test_cascading_integrity_check_partitions_tasks_by_validity(run_twice):
    table = run_twice(integrity.cascading_task_integrity).table("integrity", "tasks")
    states = rows(table.read(), "id", "project_state", "assignee_state")
    assert states == [("t1", "valid", "valid"), ("t2", "absent", "orphaned")]
    assert list_partition_folders(table) == {"is_valid=true", "is_valid=false"}


def test_rule_violations_are_stored_with_offending_values(run_twice):
    table = run_twice(integrity.value_rule_violations).table(
        "quarantine", "rule_violations"
    )
    assert rows(table.read()) == [
        ("employee_salary", "e1", {"salary": "-5"}),
        ("performance_range", "e1", {"performance_score": "9.0"}),
    ]


def test_routing_stores_every_raw_row_once(run_twice):
    table = run_twice(quality_routing).table("quality", "graded_employees")
    assert rows(table.read(), "id", "flag") == [
        ("N/A", "Red"),
        ("e1", "Yellow"),
        ("e2", "Red"),
        ("e3", "Red"),
    ]
    assert set(EMPLOYEES.columns) < set(table.read().columns)
    assert list_partition_folders(table) == {"flag=Yellow", "flag=Red"}

"""Tests for incremental file loads, rejected row recovery and change history."""

import json
from datetime import datetime

import pytest

from smeltery.company import EMPLOYEES, LANDED_FILES
from smeltery.definitions import get_definition_sql
from smeltery.lake import Extracts
from smeltery.plans.intake import queries as intake
from smeltery.plans.maintenance import loads, queries
from smeltery.plans.silver.jobs import store_silver
from smeltery.sources import folders
from tests.support import (
    add_extracts,
    data_files,
    make_department,
    connect_duckdb,
    make_employee,
    make_pay_change,
    rows,
    update,
)


def make_landed_file(path: str, month: int, content: object) -> dict:
    text = content if isinstance(content, str) else json.dumps(content)
    return {"path": path, "landed_at": datetime(2025, month, 1), "content": text}


@pytest.fixture
def arrivals(tmp_path) -> str:
    new_hire = make_employee("e2", "d2", hire_date="2025-07-01")
    files = [
        make_landed_file(
            "employees/a.json", 7, [new_hire, new_hire, make_employee("")]
        ),
        # Simulate a truncated file.
        make_landed_file("employees/cut.json", 7, '[{"id": '),
        make_landed_file("employees/b.json.tmp", 7, [new_hire]),
        make_landed_file("employees/c.csv", 7, "id\ne9\n"),
        make_landed_file("invoices/a.json", 7, [new_hire]),
        make_landed_file(
            "departments/a.csv",
            8,
            "id,name,budget,location,manager_id\nd2,Sales,5,,boss\n",
        ),
    ]
    tables = {
        "departments": [make_department("d1")],
        "employees": [make_employee("e1")],
    }
    return add_extracts(
        tmp_path / "in", **tables, client_accounts=[], tasks=[], bronze_files=files
    )


@pytest.mark.parametrize("stop", [None, "silver/employees/_staged", "loads/reports"])
def test_landed_files_are_loaded_into_gold_exactly_once(
    spark, arrivals, lake, monkeypatch, stop
):
    initial_files = data_files(
        store_silver(Extracts(spark, arrivals), lake, EMPLOYEES).path
    )
    write_marker = folders.write_marker

    def write_marker_or_interrupt(session, path, content):
        if stop in path and not path.endswith("change.json"):
            raise KeyboardInterrupt
        write_marker(session, path, content)

    if stop:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(folders, "write_marker", write_marker_or_interrupt)
            queries.incremental_lake_load(spark, arrivals, lake.root)
    for _ in range(2):
        report_df = queries.incremental_lake_load(spark, arrivals, lake.root)
        assert rows(report_df.where("rows_stored > 0")) == [
            (1, "departments", 0, 0, 0, 0, 1, 1, 1),
            (1, "employees", 4, 3, 3, 2, 3, 1, 1),
            (2, "departments", 1, 0, 1, 1, 2, 2, 3),
            (2, "employees", 0, 0, 0, 0, 3, 2, 3),
        ]
    assert rows(lake.silver(EMPLOYEES), "id") == [("e1",), ("e2",), ("e2",)]
    assert initial_files < data_files(lake.silver_table(EMPLOYEES).path)
    assert rows(
        loads.get_load_manifest(lake).read().where("load_number = 1"), "path", "reason"
    ) == [
        ("employees/a.json", None),
        ("employees/b.json.tmp", "wrong_suffix"),
        ("employees/c.csv", "wrong_suffix"),
        ("employees/cut.json", "corrupt"),
    ]


def test_all_sample_files_are_loaded_and_reapplied_after_rebuild(
    spark, test_data, lake
):
    source = Extracts(spark, str(test_data / "sf0.001"))
    report_pdf = queries.incremental_lake_load(spark, source.root, lake.root).toPandas()
    totals = report_pdf.groupby("source").sum()
    last_load = report_pdf.query("load_number == 2").set_index("source")
    assert totals.files.sum() == source.raw(LANDED_FILES).count()
    assert totals.records["tasks"] == intake.scan_json_typed(spark, source.root).count()
    assert (
        totals.records["clients"] == intake.scan_csv_typed(spark, source.root).count()
    )
    with connect_duckdb(source.root) as connection:
        for name in totals.index:
            initial_count = len(
                connection.sql(get_definition_sql(f"silver_{name}")).fetchall()
            )
            stored_count = lake.table("silver", name).read().count()
            assert (
                stored_count
                == last_load.rows_stored[name]
                == initial_count + totals.rows_added[name]
            )

    store_silver(source, lake, EMPLOYEES)
    reload_report = loads.load_new_files(lake, source.raw(LANDED_FILES))
    reload_report = reload_report.where("source = 'employees'").first()
    assert (reload_report.load_number, reload_report.files) == (3, 0)
    assert reload_report.rows_added == totals.rows_added["employees"]
    assert reload_report.gold_employees == last_load.gold_employees["employees"]


def test_recovered_rows_are_loaded_into_silver_and_gold_exactly_once(
    spark, tmp_path, lake
):
    recoverable = make_employee("lost", "N/A", education="", salary=7)
    unrecoverable = [
        make_employee("e1", ""),
        make_employee(""),
        make_employee("gone", ""),
    ]
    data_dir = add_extracts(
        tmp_path / "in",
        departments=[make_department("d1"), make_department("d2")],
        employees=[make_employee("e1"), *unrecoverable, recoverable, recoverable],
        employee_updates=[
            update(1, 1, {"id": "lost", "education": "High School"}),
            update(2, 2, {"id": "lost", "hire_date": "1999-01-01"}),
        ],
        salary_history=[
            make_pay_change("lost", "2020-01-01", 5),
            make_pay_change("lost", "2021-01-01", 6, "d2"),
        ],
    )
    for _ in range(2):
        report_df = queries.rejected_employee_recovery(spark, data_dir, lake.root)
        sources = rows(
            report_df.where("outcome = 'recovered'"), "from_updates", "from_history"
        )
        assert sources == [(["education"], ["department_id"])] * 2
        recovered_df = lake.silver(EMPLOYEES).where("id != 'e1'")
        assert (
            rows(recovered_df, "education", "hire_date")
            == [("High School", "2020-01-01")] * 2
        )
        mart_rows = rows(lake.gold_table.read(), "department_id", "total_salary_cost")
        assert mart_rows == [("d1", None), ("d2", 14)]
    quarantined_df = lake.table("quarantine", "unrecovered_employees").read()
    assert rows(quarantined_df, "id", "department_id", "outcome") == [
        ("", "d1", "no_id"),
        ("e1", "", "already_present"),
        ("gone", "", "incomplete"),
    ]


def test_late_arriving_update_is_merged_into_history_in_order(spark, tmp_path, lake):
    def load_history(name: str, *changes: tuple[int, int]) -> list[tuple]:
        updates = [
            update(day, day, make_employee("e", salary=salary))
            for day, salary in changes
        ]
        snapshot = [
            make_employee("e", salary=100),
            make_employee("e"),
            make_employee("other", salary=1),
        ]
        data_dir = add_extracts(
            tmp_path / name, employees=snapshot, employee_updates=updates
        )
        history_df = queries.employee_change_history(spark, data_dir, lake.root).where(
            "id = 'e'"
        )
        return rows(history_df, "version", "day(valid_from)", "day(valid_to)", "salary")

    assert load_history("first", (5, 100), (9, 300)) == [
        (1, None, 9, 100),
        (2, 9, None, 300),
    ]
    # The day 5 update was a no-op until the late day 3 update arrived.
    expected = [(1, None, 3, 100), (2, 3, 5, 200), (3, 5, 9, 100), (4, 9, None, 300)]
    assert (
        load_history("late", (3, 200))
        == load_history("repeated", (3, 200), (9, 300))
        == expected
    )

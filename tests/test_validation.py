"""Test optional validation rules: allowed values, referential integrity and year-zero dates."""

import json

import pytest

from smeltery.cli import main
from smeltery.company import EMPLOYEES, PROJECTS, SOURCES, TASKS
from smeltery.plans.integrity.queries import allowed_value_violations
from smeltery.plans.refresh.queries import validated_lake_refresh
from smeltery.rules import apply_rules
from smeltery.sources.tables import StoredTable
from tests.support import (
    add_extracts,
    make_client,
    make_department,
    make_employee,
    make_pay_change,
    make_project,
    rows,
    make_task,
)


@pytest.fixture
def extracts(tmp_path) -> str:
    return add_extracts(
        tmp_path / "in",
        departments=[make_department("d1"), make_department("d1")],
        employees=[make_employee("e1", hire_date="soon"), make_employee("stray", "d9")],
        salary_history=[
            make_pay_change("e1", "2024-01-01", 1),
            make_pay_change("stray", "2024-01-01", 1),
        ],
        client_accounts=[make_client("c1"), make_client("c2", status="Lost")],
        projects=[
            make_project("p1", status="on_hold"),
            make_project("p2", client_id="c2"),
        ],
        tasks=[
            make_task("good", status="IN-PROGRESS ", priority="N/A"),
            make_task("cascaded", "p2", "stray"),
            make_task("odd", "p2", priority="Whenever"),
            make_task("", status="Whatever"),
        ],
    )


def test_rejections_cascade_and_all_rejected_rows_are_quarantined(
    spark, extracts, lake
):
    counts_df = validated_lake_refresh(spark, extracts, lake.root)
    assert ("tasks", 4, 1, 1, 1, 1, 1, 0) in rows(counts_df)
    labels = rows(lake.silver(TASKS), "id", "status", "priority")
    assert labels == [("good", "In Progress", "Unknown")]
    assert rows(lake.silver(PROJECTS), "id", "status") == [("p1", "On Hold")]
    dates = rows(lake.silver(EMPLOYEES), "hire_date", "raw_hire_date", "year_hire_date")
    assert dates == [("0000-01-01", "soon", 0)]
    assert rows(
        lake.quarantine_table(TASKS).read(), "id", "reason", "failed_columns"
    ) == [
        ("", "incomplete", ["id"]),
        ("cascaded", "orphan", ["assigned_to", "project_id"]),
        ("odd", "disallowed", ["priority"]),
    ]
    validated_mart = rows(lake.gold_table.read().drop("gold_processed_at"))

    assert main(["refresh", lake.root]) == 0
    assert (
        lake.silver(TASKS).count() == 3
        and "raw_hire_date" not in lake.silver(EMPLOYEES).columns
    )
    assert rows(lake.gold_table.read().drop("gold_processed_at")) == validated_mart


def test_rules_file_applies_only_to_configured_tables_and_columns(
    spark, extracts, lake, tmp_path
):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps({"tasks": {"allowed": {"priority": ["When ever"]}}})
    )
    violations_df = allowed_value_violations(spark, extracts, str(rules_path))
    assert rows(violations_df) == [
        ("tasks", "odd", "priority", "Whenever", "When ever")
    ]
    assert (
        main(
            [
                "refresh",
                lake.root,
                "--extracts",
                extracts,
                "--validate",
                str(rules_path),
            ]
        )
        == 0
    )
    assert rows(lake.silver(TASKS), "priority") == [
        ("Unknown",),
        ("Unknown",),
        ("When ever",),
    ]
    assert lake.silver(EMPLOYEES).count() == 2


def test_single_source_foreign_keys_are_validated_against_parent_table(spark, tmp_path):
    rules_path, source_path, sites_path, output_path, quarantine_path = (
        tmp_path / name for name in ("rules.json", "in.csv", "sites", "out", "rejected")
    )
    config = {"name": "visits", "export": "visits.csv", "date_column": "day"}
    rules_path.write_text(json.dumps(config | {"references": {"site": "sites"}}))
    source_path.write_text("site,day\na,2024-01-01\nb,2024-01-01\n,2024-01-01\n")
    spark.sql("SELECT 'a' AS id").write.parquet(str(sites_path))
    command = [
        "silver",
        str(rules_path),
        str(source_path),
        str(output_path),
        "--quarantine",
        str(quarantine_path),
    ]
    with pytest.raises(ValueError, match="not given: sites"):
        main(command)
    main([*command, "--parent", "sites", str(sites_path)])
    assert rows(StoredTable(spark, str(output_path)).read(), "site") == [
        (None,),
        ("a",),
    ]
    assert rows(StoredTable(spark, str(quarantine_path)).read(), "site", "reason") == [
        ("b", "orphan")
    ]


def test_apply_rules_rejects_unknown_tables():
    with pytest.raises(ValueError, match="unknown tables: staff, task"):
        apply_rules(
            SOURCES, {"task": {}, "tasks": {"references": {"assigned_to": "staff"}}}
        )

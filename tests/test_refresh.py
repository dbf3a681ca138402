"""Test the end-to-end lake refresh and individual CLI jobs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery.cli import main
from smeltery.company import DEPARTMENTS, EMPLOYEES, SOURCES, TASKS
from smeltery.lake import Extracts, Lake
from smeltery.plans.gold.queries import org_totals
from smeltery.plans.refresh.jobs import land_sources, read_last_run, refresh_lake
from smeltery.plans.refresh.queries import lake_refresh
from smeltery.plans.silver.queries import silver_new_source_by_rules
from smeltery.sources.tables import StoredTable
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
def extracts(tmp_path) -> str:
    tables = {
        **{name: [{}] for name in RAW_COLUMNS},
        "departments": [make_department("d1", budget="100")],
        "employees": [
            make_employee("e1", salary=5, name="Ada"),
            make_employee("e2"),
            make_employee(""),
        ],
        "tasks": [make_task("t1"), make_task("t2", created_date="2024-02-01")],
    }
    return add_extracts(tmp_path / "extracts", **tables)


def corrupt_employees_file(lake: Lake) -> Path:
    # Simulate a truncated JSON export.
    corrupt_file = Path(lake.raw_path(EMPLOYEES), "cut-off.json")
    corrupt_file.write_text('[{"id": "e')
    return corrupt_file


def test_refresh_is_idempotent(spark, extracts, lake):
    first_run = rows(lake_refresh(spark, extracts, lake.root))
    assert ("silver_employees", "silver", 3, 2, True) in first_run
    assert ("gold_department_analytics", "gold", 2, 1, True) in first_run
    assert ("data_quality_report", "quality", 9, 111, True) in first_run
    assert rows(lake_refresh(spark, lake.root, lake.root)) == first_run
    assert rows(org_totals(spark, lake.root)) == rows(org_totals(spark, extracts))

    silver_path = Path(lake.silver_table(EMPLOYEES).path)
    for file in data_files(silver_path):
        assert file.startswith("year_hire_date=2020/month_hire_date=1/day_hire_date=1/")
        assert not set(pq.read_schema(silver_path / file).names) & set(
            EMPLOYEES.dropped
        )


def test_corrupt_source_fails_only_dependent_jobs_and_resume_reruns_them(
    spark, extracts, lake
):
    land_sources(Extracts(spark, extracts), lake)
    corrupt_file = corrupt_employees_file(lake)
    outcomes = refresh_lake(lake)
    errors = {
        outcome.job: outcome.error for outcome in outcomes if not outcome.succeeded
    }
    assert errors.keys() == {
        "silver_employees",
        "gold_department_analytics",
        "data_quality_report",
    }
    assert "cut-off.json" in errors["silver_employees"]
    assert "silver_employees" in errors["gold_department_analytics"]
    assert read_last_run(lake) == outcomes
    assert [spec for spec in SOURCES if not lake.silver_table(spec).is_complete()] == [
        EMPLOYEES
    ]
    assert not lake.gold_table.is_complete() and not lake.quality_table.is_complete()

    task_files = data_files(lake.silver_table(TASKS).path)
    with pytest.raises(FileExistsError):
        land_sources(Extracts(spark, extracts), lake, [EMPLOYEES])
    corrupt_file.write_text("[]")
    assert [outcome.succeeded for outcome in refresh_lake(lake, resume=True)] == [
        True
    ] * 8
    assert data_files(lake.silver_table(TASKS).path) == task_files
    assert rows(lake.gold_table.read(), "total_employees") == [(2,)]


def test_failed_refresh_exits_nonzero_and_preserves_existing_tables(extracts, lake):
    assert main(["refresh", lake.root, "--extracts", extracts, "--grain", "year"]) == 0
    corrupt_employees_file(lake)
    assert main(["refresh", lake.root]) == 1
    assert rows(lake.silver(EMPLOYEES), "id") == [("e1",), ("e2",)]
    assert lake.gold_table.is_complete() and lake.quality_table.is_complete()


def test_cli_runs_standalone_jobs_with_explicit_paths(
    spark, extracts, tmp_path, caplog
):
    paths = {
        name: str(tmp_path / name)
        for name in ("employees", "departments", "mart", "report")
    }
    for name in ("employees", "departments"):
        assert main(["silver", name, f"{extracts}/{name}.parquet", paths[name]]) == 0
    assert "employees: read 3, dropped 1, wrote 2" in caplog.text
    assert (
        main(
            [
                "gold",
                paths["employees"],
                paths["departments"],
                paths["mart"],
                "--as-of",
                "2025-01-01",
            ]
        )
        == 0
    )
    mart_df = StoredTable(spark, paths["mart"]).read()
    assert rows(mart_df, "total_budget", "year(gold_processed_at)") == [(200, 2025)]
    assert (
        main(
            ["quality", f"{extracts}/employees.parquet", paths["report"], "--red", "50"]
        )
        == 0
    )
    assert ("id", "Yellow") in rows(
        StoredTable(spark, paths["report"]).read(), "`column`", "flag"
    )
    assert "columns per flag" in caplog.text


def test_cli_loads_and_maintains_new_source_from_rules_file(spark, tmp_path, capsys):
    rules_path, source_path, feed_path, table_path = (
        tmp_path / name for name in ("rules.json", "in.csv", "feed.csv", "out")
    )
    config = {
        "name": "visits",
        "export": "visits.csv",
        "date_column": "day",
        "required": ["id"],
    }
    rules_path.write_text(json.dumps(config))
    source_path.write_text("id,day\na,2024-01-01\nb,2024-02-01\n,2024-02-01\n")
    main(["silver", str(rules_path), str(source_path), str(table_path)])
    source_path.write_text("id,day\nc,2024-03-01\n")
    main(
        [
            "reload",
            str(rules_path),
            str(source_path),
            str(table_path),
            "--first",
            "2024-02-01",
        ]
    )
    feed_path.write_text(
        "update_id,changed_at,id,day\n10,2025-01-01,c,2024-04-01\n9,2025-01-01,c,2024\n"
    )
    main(["upsert", str(rules_path), str(feed_path), str(table_path)])
    stored_df = StoredTable(spark, str(table_path)).read()
    assert rows(stored_df, "id", "day") == [("a", "2024-01-01"), ("c", "2024-04-01")]
    main(
        [
            "compact",
            str(rules_path),
            str(table_path),
            str(tmp_path / "copy"),
            "--grain",
            "year",
        ]
    )
    assert len(data_files(tmp_path / "copy")) == 1
    main(["expired", str(rules_path), str(table_path), "2024-01-02"])
    assert (
        capsys.readouterr().out == f"{table_path}/year_day=2024/month_day=1/day_day=1\n"
    )


def test_cli_runs_query_by_name_with_parameters(spark, extracts, tmp_path):
    output_path = str(tmp_path / "health")
    main(
        [
            "query",
            "department_health",
            extracts,
            "--threshold-pct",
            "5",
            "--output",
            output_path,
        ]
    )
    assert rows(spark.read.parquet(output_path), "department_id", "flag") == [
        ("d1", "Yellow")
    ]


@pytest.mark.usefixtures("spark")
def test_job_rejects_overlapping_input_and_output_paths(extracts):
    with pytest.raises(ValueError, match="overlaps"):
        main(["silver", "tasks", f"{extracts}/tasks.parquet", extracts])


def test_resume_rebuilds_incomplete_tables_and_their_dependents(
    spark, extracts, lake, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            type(spark.conf), "set", lambda *_: pytest.fail("the session was changed")
        )
        lake_refresh(spark, extracts, lake.root)
    task_files = data_files(lake.silver_table(TASKS).path)
    generation = lake.gold_table.generation
    # Remove the markers to simulate an interrupted rebuild.
    for marker in ("_layout.json", "_SUCCESS"):
        Path(lake.silver_table(DEPARTMENTS).path, marker).unlink()
    assert all(outcome.succeeded for outcome in refresh_lake(lake, resume=True))
    assert (
        lake.silver_table(DEPARTMENTS).is_complete()
        and lake.gold_table.generation != generation
    )
    assert data_files(lake.silver_table(TASKS).path) == task_files


def test_overlong_partition_value_fails_and_leaves_mart_readable(spark, extracts, lake):
    lake_refresh(spark, extracts, lake.root)
    add_extracts(Path(extracts), departments=[make_department("d1", name="x" * 300)])
    lake_refresh(spark, extracts, lake.root)
    (failed_job,) = (
        outcome for outcome in read_last_run(lake) if not outcome.succeeded
    )
    assert "department_name is too long" in failed_job.error
    assert rows(lake.gold_table.read(), "department_name") == [("d1",)]


def test_source_missing_column_used_by_rules_fails_before_write(spark, tmp_path, lake):
    source_dir = add_extracts(
        tmp_path / "whole", events=[{"event_id": 1, "user_id": 2}]
    )

    def load_without_column(column: str):
        events_df = spark.read.parquet(f"{source_dir}/events.parquet").drop(column)
        events_df.write.parquet(f"{tmp_path}/{column}/events.parquet")
        return silver_new_source_by_rules(spark, str(tmp_path / column), lake.root)

    assert load_without_column("props").count() == 1
    for rule_column in ("user_id", "value"):
        with pytest.raises(ValueError, match=f"lacks: {rule_column}"):
            load_without_column(rule_column)
    assert lake.table("silver", "events").read().count() == 1


def test_cli_cleans_up_temporary_data(spark, extracts, tmp_path, monkeypatch):
    # Use an isolated directory because other sessions also write to the real shared one.
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "smeltery.sources.workspace.shared_folder", lambda _: str(shared_dir)
    )
    for name in ("duplicate_key_report", "department_rankings"):
        main(["query", name, extracts])
    assert list(shared_dir.rglob("*")) == [shared_dir / "smeltery"]

"""Test that streams match batch results regardless of batching, ordering, restarts and replays."""

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery.catalog import QUERIES
from smeltery.company import PROJECTS, TASKS
from smeltery.definitions import get_definition_sql
from smeltery.lake import Extracts, Lake
from smeltery.plans.silver.jobs import store_silver
from smeltery.streaming import gate, jobs, queries
from smeltery.streaming.runner import Run, read_raw_stream
from tests.awkward import write_edge_case_extracts
from tests.support import (
    PROCESSING_TIME_COLUMNS,
    add_extracts,
    assert_matches_sql,
    data_files,
    make_department,
    make_employee,
    make_project,
    rows,
    run_checks_concurrently,
    make_task,
    update,
)

STREAM_INPUTS = {
    "stream_silver_tasks": ["tasks"],
    "stream_quality_report": ["employees"],
    "stream_department_analytics": ["employees"],
    "stream_task_upsert": ["task_updates"],
    "stream_daily_reject_rate": ["task_updates"],
    "stream_tasks_awaiting_project": ["tasks", "projects"],
}


def remove_last_commit(lake_dir: Path) -> None:
    """Simulate a crash between the sink write and checkpoint commit, forcing a batch replay."""
    for commits_dir in lake_dir.glob("checkpoints/**/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def assert_incremental_matches_batch(spark, tmp_path: Path, name: str) -> None:
    batch_dir = Path(write_edge_case_extracts(tmp_path / "whole", seed=7))
    tables = {
        path.stem: pq.read_table(path).to_pylist() for path in batch_dir.iterdir()
    }
    stream_tables = {table: tables.pop(table) for table in STREAM_INPUTS[name]}
    for records in stream_tables.values():
        random.Random(8).shuffle(records)
    input_dir = tmp_path / "inbox"
    lake_dir = tmp_path / "lake"
    add_extracts(input_dir, **tables)
    for i in range(3):
        add_extracts(
            input_dir,
            **{table: records[i::3] for table, records in stream_tables.items()},
        )
        QUERIES[name](spark, str(input_dir), str(lake_dir))
        remove_last_commit(lake_dir)
    result_df = QUERIES[name](spark, str(input_dir), str(lake_dir))
    assert_matches_sql(
        result_df.drop(*PROCESSING_TIME_COLUMNS), get_definition_sql(name), batch_dir
    )


@pytest.fixture(scope="module")
def restarts(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")
    yield from run_checks_concurrently(
        request, lambda name: assert_incremental_matches_batch(spark, root / name, name)
    )


def test_employee_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    lake_dir = tmp_path / "lake"
    for name in ("a", "b"):
        # The second file in each batch contains deliberately truncated JSON.
        contents = {
            name: json.dumps([make_employee(name)] * 2),
            f"{name}-cut": '[{"id": ',
        }
        files = [
            {"path": f"employees/{file}.json", "content": text}
            for file, text in contents.items()
        ]
        silver_df = queries.stream_employee_files(
            spark, add_extracts(input_dir, bronze_files=files), str(lake_dir)
        )
        remove_last_commit(lake_dir)
    assert rows(silver_df, "path", "id") == [
        (f"employees/{name}.json", name) for name in "aabb"
    ]
    quarantine_table = Lake(spark, str(lake_dir)).table(
        "quarantine", "corrupt_employee_files"
    )
    assert rows(quarantine_table.read()) == [
        ("employees/a-cut.json",),
        ("employees/b-cut.json",),
    ]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    lake_dir = str(tmp_path / "lake")
    queries.stream_silver_tasks(
        spark, add_extracts(input_dir, tasks=[make_task("recent")]), lake_dir
    )
    processed_files = set(input_dir.glob("*/*"))
    add_extracts(input_dir, tasks=[make_task("restored")])
    for restored_file in set(input_dir.glob("*/*")) - processed_files:
        os.utime(restored_file, (10**9, 10**9))
    silver_df = queries.stream_silver_tasks(spark, str(input_dir), lake_dir)
    assert rows(silver_df, "id") == [("recent",), ("restored",)]


def test_stream_rejects_sink_containing_batch_rows(spark, tmp_path):
    source = Extracts(spark, add_extracts(tmp_path / "inbox", tasks=[make_task("t")]))
    lake = Lake(spark, str(tmp_path / "lake"))
    table = store_silver(source, lake, TASKS)
    run = Run(lake.checkpoint("tasks"))
    with pytest.raises(ValueError, match="batch rows"):
        jobs.start_silver(read_raw_stream(source, TASKS), TASKS, table, run)


def test_task_is_buffered_until_its_project_arrives(spark, tmp_path):
    def ingest_batch(tasks: list[dict], *project_ids: str) -> list[tuple]:
        projects = [
            {"id": id, "department_id": "d", "client_id": "c"} for id in project_ids
        ]
        input_dir = add_extracts(tmp_path / "inbox", tasks=tasks, projects=projects)
        states_df = queries.stream_tasks_awaiting_project(
            spark, input_dir, str(tmp_path / "lake")
        )
        return rows(states_df, "id", "state")

    assert ingest_batch([make_task("early", "p1")]) == [("early", "waiting")]
    assert ingest_batch([], "p1", "p1", "p2") == [("early", "released")]
    assert ingest_batch([make_task("late", "p2")], "p1") == [
        ("early", "released"),
        ("late", "released"),
    ]


def test_mart_rewrites_only_changed_departments(spark, tmp_path):
    input_dir = add_extracts(
        tmp_path / "inbox", departments=[make_department("d1"), make_department("d2")]
    )

    def ingest_batch(*department_ids: str) -> dict:
        add_extracts(
            Path(input_dir), employees=[make_employee("e", id) for id in department_ids]
        )
        mart_df = queries.stream_department_analytics(
            spark, input_dir, str(tmp_path / "lake")
        )
        return dict(rows(mart_df, "department_id", "gold_processed_at"))

    mart_dir = tmp_path / "lake/streamed/department_analytics"
    before = ingest_batch("d1", "d2")
    d1_files = {path for path in data_files(mart_dir) if "=d1/" in path}
    after = ingest_batch("d2")
    assert d1_files and d1_files < data_files(mart_dir)
    assert after["d1"] == before["d1"] and after["d2"] > before["d2"]


def test_running_stream_ingests_new_bronze_files(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    bronze_dir = Path(lake.raw_path(TASKS))
    table = lake.table("streamed", "tasks")
    bronze_dir.mkdir(parents=True)
    run = Run(lake.checkpoint("tasks"), every="100 milliseconds")
    query = jobs.start_silver(
        read_raw_stream(lake, TASKS, files_per_batch=1), TASKS, table, run
    )
    try:
        for count, name in enumerate(["t1", "t2"], 1):
            staged_file = tmp_path / f"{name}.json"
            staged_file.write_text(
                json.dumps([make_task(name, estimated_hours="soon")])
            )
            staged_file.rename(bronze_dir / staged_file.name)
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows(table.read(), "estimated_hours") == [(0,)] * count
    finally:
        query.stop()
    with pytest.raises(ValueError, match="belongs to a stream"):
        table.replace_partitions(table.read())


def test_streaming_mart_reflects_department_updates(spark, tmp_path, lake):
    def ingest_batch(**tables) -> list[tuple]:
        input_dir = add_extracts(tmp_path / "inbox", **tables)
        return rows(
            queries.stream_department_analytics(spark, input_dir, lake.root),
            "department_id",
        )

    employees = [make_employee("e1", "d1"), make_employee("e2", "d2")]
    assert ingest_batch(departments=[make_department("d1")], employees=employees) == [
        ("d1",)
    ]
    assert ingest_batch(
        departments=[make_department("d2")], employees=employees[:1]
    ) == [("d1",), ("d2",)]


def test_task_updates_are_reapplied_after_table_rebuild(spark, tmp_path, lake):
    updates = [update(1, 1, make_task("t", status="Done"))]
    input_dir = add_extracts(
        tmp_path / "inbox", tasks=[make_task("t", status="Open")], task_updates=updates
    )
    for _ in range(2):
        store_silver(Extracts(spark, input_dir), lake, TASKS)
        assert rows(
            queries.stream_task_upsert(spark, input_dir, lake.root), "status"
        ) == [("Done",)]


def test_backlog_is_deduplicated_in_micro_batches_with_one_stateful_operator(
    spark, tmp_path, lake
):
    for i in range(3):
        updates = [update(9, 1, make_task(""))] * 50 + [update(i, 1, make_task("t"))]
        input_dir = add_extracts(tmp_path / "inbox", task_updates=updates)
    reject_rate_df = queries.stream_daily_reject_rate(
        spark, input_dir, lake.root, files_per_batch=1
    )
    assert rows(reject_rate_df, "updates", "rejected") == [(4, 1)]
    checkpoint_dir = Path(lake.checkpoint("reject_rate"))
    assert len(list(checkpoint_dir.glob("commits/[0-9]"))) == 3
    assert len(list(checkpoint_dir.glob("state/*"))) == 1


def test_joiner_reads_each_batch_once_and_compacts_parent_keys(
    spark, tmp_path, lake, monkeypatch
):
    monkeypatch.setattr(gate, "COMPACT_EVERY", 2)
    joiner = gate.ParentChildJoiner(spark, str(tmp_path / "gate"))
    for i in range(3):
        batch = {
            "tasks": [make_task(f"t{i}", "p0")],
            "projects": [make_project(f"p{i}")],
        }
        source = Extracts(spark, add_extracts(tmp_path / "inbox", **batch))
        tasks_df = read_raw_stream(source, TASKS)
        projects_df = read_raw_stream(source, PROJECTS)
        query = joiner.start(
            tasks_df, "project_id", projects_df, Run(lake.checkpoint("gate"))
        )
        query.awaitTermination()
        assert query.lastProgress.numInputRows == 2
    assert rows(joiner.released(), "id") == [("t0",), ("t1",), ("t2",)]
    assert pq.read_table(tmp_path / "gate/parents/1").num_rows == 3

"""Tests that maintenance jobs are idempotent and modify only the affected partitions."""

from datetime import date
from pathlib import Path

import pytest

from smeltery.company import EMPLOYEES, PROJECTS, SALARY_HISTORY, TASKS
from smeltery.lake import Extracts, Lake
from smeltery.plans.gold import mart
from smeltery.plans.gold.queries import gold_department_analytics
from smeltery.plans.maintenance import changes, partitions, queries
from smeltery.plans.silver.jobs import store_silver
from smeltery.plans.silver.queries import DATED_TASKS, quarantine_invalid_dates
from smeltery.session import session_settings
from smeltery.sources.tables import StoredTable
from smeltery.sources.workspace import Workspace
from tests.support import (
    add_extracts,
    data_files,
    make_department,
    make_employee,
    get_final_plan,
    rows,
    make_task,
    update,
)


def make_pay_history(spark, data_dir: Path, *effective_dates: date | None) -> Extracts:
    keys = {"id": "s", "employee_id": "e", "department_id": "d"}
    return Extracts(
        spark,
        add_extracts(
            data_dir,
            salary_history=[{**keys, "effective_date": day} for day in effective_dates],
        ),
    )


def read_effective_dates(table: StoredTable) -> list[str]:
    return [day for (day,) in rows(table.read(), "string(effective_date)")]


def test_partition_read_prunes_non_matching_partitions(spark, tmp_path, lake):
    start_dates = [
        date(2024, 11, 14),
        date(2024, 11, 15),
        date(2025, 3, 14),
        date(2025, 3, 15),
        None,
    ]
    projects = [
        {
            "id": f"{status} {day}",
            "department_id": "d",
            "client_id": "c",
            "status": status,
            "start_date": day,
        }
        for status in ("In Progress", "in progress")
        for day in start_dates
    ]
    data_dir = add_extracts(tmp_path / "in", projects=projects)
    table = store_silver(Extracts(spark, data_dir), lake, PROJECTS)
    for file in data_files(table.path):
        in_date_range = (
            "=11/day_start_date=15/" in file or "=3/day_start_date=14/" in file
        )
        if not (in_date_range and file.startswith("status=In Progress/")):
            # Corrupt the file so that any attempt to read it fails.
            Path(table.path, file).write_text("not Parquet")
    result_df = queries.silver_partition_read(spark, data_dir, lake.root)
    assert rows(result_df, "id") == [
        ("In Progress 2024-11-15",),
        ("In Progress 2025-03-14",),
    ]


def test_reload_overwrites_only_requested_date_range(spark, tmp_path, lake):
    spec = SALARY_HISTORY
    table = lake.silver_table(SALARY_HISTORY)
    old_source = make_pay_history(
        spark,
        tmp_path / "old",
        None,
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 2, 1),
    )
    new_source = make_pay_history(
        spark,
        tmp_path / "new",
        date(2020, 1, 1),
        *[date(2025, 1, 1)] * 2,
        date(2025, 3, 1),
    )
    partitions.overwrite_date_range(table, spec, old_source.raw(spec))
    out_of_range_files = {
        file for file in data_files(table.path) if "=2025/" not in file
    }
    for _ in range(2):
        partitions.overwrite_date_range(
            table, spec, new_source.raw(spec), first=date(2025, 1, 1)
        )
        assert read_effective_dates(table) == [
            "0000-01-01",
            "2024-12-31",
            "2025-01-01",
            "2025-01-01",
            "2025-03-01",
        ]
        assert {
            file for file in data_files(table.path) if "=2025/" not in file
        } == out_of_range_files


def test_reload_pushes_down_date_predicate(spark, tmp_path, lake, monkeypatch):
    plans = []
    monkeypatch.setattr(
        StoredTable, "write", lambda _, df, *args: plans.append(get_final_plan(df))
    )
    raw_df = make_pay_history(spark, tmp_path / "in", date(2025, 1, 1)).raw(
        SALARY_HISTORY
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        table = lake.silver_table(SALARY_HISTORY)
        partitions.overwrite_date_range(
            table, SALARY_HISTORY, raw_df, first=date(2025, 1, 1)
        )
    assert "GreaterThanOrEqual(effective_date,2025-01-01)" in plans[0]


def test_adjacent_range_loads_preserve_rows_with_invalid_dates(spark, tmp_path, lake):
    tasks = [
        make_task(day, created_date=day) for day in ("2024-01-01", "2024-01-02", "soon")
    ]
    raw_df = Extracts(spark, add_extracts(tmp_path / "in", tasks=tasks)).raw(TASKS)
    partitions.overwrite_date_range(
        lake.silver_table(TASKS), TASKS, raw_df, last=date(2024, 1, 1)
    )
    partitions.overwrite_date_range(
        lake.silver_table(TASKS), TASKS, raw_df, first=date(2024, 1, 2)
    )
    assert rows(lake.silver(TASKS), "id") == rows(raw_df, "id")


def test_purge_deletes_expired_partitions_without_rewriting_files(spark, tmp_path):
    cutoff = date(2018, 7, 16)
    workspace = Workspace(spark, "lake")
    source = make_pay_history(
        spark, tmp_path, None, date(2015, 1, 1), date(2018, 7, 15), cutoff
    )
    table = store_silver(source, Lake(spark, workspace.path), SALARY_HISTORY)
    original_files = data_files(table.path)
    purged_dirs = partitions.purge_expired_partitions(
        table, SALARY_HISTORY, cutoff, workspace
    )
    assert len(purged_dirs) == 2 and not any(
        Path(partition_dir).exists() for partition_dir in purged_dirs
    )
    assert not Path(table.path, "year_effective_date=2015").exists()
    assert read_effective_dates(table) == ["0000-01-01", "2018-07-16"]
    assert data_files(table.path) < original_files
    assert (
        partitions.purge_expired_partitions(table, SALARY_HISTORY, cutoff, workspace)
        == []
    )
    assert source.raw(SALARY_HISTORY).count() == 4


def test_purge_rejects_table_outside_workspace(spark, tmp_path, lake):
    table = store_silver(
        make_pay_history(spark, tmp_path / "in", date(2015, 1, 1)), lake, SALARY_HISTORY
    )
    with pytest.raises(PermissionError):
        partitions.purge_expired_partitions(
            table, SALARY_HISTORY, date(2020, 1, 1), Workspace(spark, "other")
        )
    assert read_effective_dates(table) == ["2015-01-01"]


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, test_data, lake
):
    data_dir = str(test_data / "sf0.001")
    monthly_stats = queries.silver_compaction(spark, data_dir, lake.root).collect()
    assert {month.data_files for month in monthly_stats} == {1}
    original_files = data_files(lake.silver_table(TASKS).path)
    yearly_stats = queries.silver_compaction(
        spark, data_dir, lake.root, "year", 100_000
    ).collect()
    assert max(year.data_files for year in yearly_stats) > 1
    assert sum(year.distinct_days for year in yearly_stats) == sum(
        month.distinct_days for month in monthly_stats
    )
    assert data_files(lake.silver_table(TASKS).path) == original_files
    for name, partition_stats in (
        ("tasks_by_month", monthly_stats),
        ("tasks_by_year", yearly_stats),
    ):
        assert rows(lake.table("silver", name).read()) == rows(lake.silver(TASKS))
        assert len(data_files(lake.table("silver", name).path)) == sum(
            row.data_files for row in partition_stats
        )


def test_repair_moves_only_year_zero_rows(spark, tmp_path, lake):
    task_dates = [("bad", "soon"), ("bad", None), ("bad", "2024-01-01"), ("stuck", "")]
    corrections = [
        update(1, 2, {"id": "bad", "created_date": "2024-5-6"}),
        update(2, 1, make_task("bad", created_date="2024-03-03")),
        update(3, 3, make_task("bad", created_date="still unknown")),
    ]
    tasks = [make_task(task_id, created_date=day) for task_id, day in task_dates]
    data_dir = add_extracts(tmp_path / "in", tasks=tasks, task_updates=corrections)
    quarantine_invalid_dates(spark, data_dir, lake.root)
    path = lake.table("silver", DATED_TASKS).path
    valid_date_files = {file for file in data_files(path) if "=2024/" in file}
    for _ in range(2):
        result_df = queries.year_zero_repair(spark, data_dir, lake.root)
        assert rows(result_df, "id", "created_date", "repaired") == [
            ("bad", "2024-01-01", False),
            ("bad", "2024-05-06", True),
            ("bad", "2024-05-06", True),
            ("stuck", "0000-01-01", False),
        ]
        assert valid_date_files < data_files(path)


@pytest.mark.parametrize("stopped", [None, (changes, "upsert"), (mart, "replace_keys")])
def test_incremental_refresh_handles_department_transfer(
    spark, tmp_path, lake, monkeypatch, stopped
):
    data_dir = add_extracts(
        tmp_path / "in",
        departments=[
            make_department("left"),
            make_department("joined", name="Sales"),
            make_department("other", name="Sales"),
        ],
        employees=[make_employee("mover", "left"), make_employee("stayer", "other")],
        employee_updates=[
            update(1, 1, make_employee("mover", "joined")),
            update(2, 2, make_employee("mover", "")),
        ],
    )
    initial_timestamps = dict(
        rows(
            gold_department_analytics(spark, data_dir, lake.root),
            "department_id",
            "gold_processed_at",
        )
    )

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    if stopped:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(*stopped, raise_interrupt)
            queries.gold_incremental_refresh(spark, data_dir, lake.root)
    refreshed_df = queries.gold_incremental_refresh(spark, data_dir, lake.root)
    assert rows(refreshed_df, "department_id", "refreshed") == [
        ("joined", True),
        ("other", False),
    ]
    timestamps = dict(rows(refreshed_df, "department_id", "gold_processed_at"))
    assert timestamps["joined"] > timestamps["other"] == initial_timestamps["other"]
    expected = rows(refreshed_df)
    assert (
        rows(queries.gold_incremental_refresh(spark, data_dir, lake.root)) == expected
    )


def test_incremental_refresh_syncs_mart_after_silver_upsert_and_rebuild(
    spark, tmp_path, lake
):
    data_dir = add_extracts(
        tmp_path / "in",
        departments=[
            make_department("d1"),
            make_department("d2"),
            make_department("d3"),
        ],
        employees=[
            make_employee("mover"),
            make_employee("e2"),
            make_employee("e3", "d3"),
        ],
        employee_updates=[update(1, 1, make_employee("mover", "d2"))],
    )

    def refresh_mart() -> list[tuple]:
        result_df = queries.gold_incremental_refresh(spark, data_dir, lake.root)
        return rows(result_df, "department_id", "total_employees", "refreshed")

    gold_department_analytics(spark, data_dir, lake.root)
    queries.silver_employees_upsert(spark, data_dir, lake.root)
    assert refresh_mart() == [("d1", 1, True), ("d2", 1, True), ("d3", 1, False)]
    add_extracts(tmp_path / "in", employees=[make_employee("e4", "d3")])
    store_silver(Extracts(spark, data_dir), lake, EMPLOYEES)
    assert refresh_mart() == [("d1", 1, True), ("d2", 1, True), ("d3", 2, False)]


def test_compaction_never_increases_file_count(spark, tmp_path, lake):
    data_dir = add_extracts(
        tmp_path / "in", tasks=[make_task(f"t{index}") for index in range(200)]
    )
    stats_df = queries.silver_compaction(
        spark, data_dir, lake.root, target_file_bytes=1000
    )
    assert rows(stats_df, "row_count", "data_files") == [(200, 1)]


def test_delivery_schemas_are_merged_by_column_name(spark, tmp_path):
    path = tmp_path / SALARY_HISTORY.export
    keys = "'e' AS employee_id, 's' AS id, 'd' AS department_id"
    spark.sql(f"SELECT {keys}, 'Raise' AS change_reason").write.parquet(
        f"{path}/delivery=old"
    )
    spark.sql(f"SELECT 5L AS stock_options, 1 AS extra, {keys}").write.parquet(
        f"{path}/delivery=new"
    )
    cleaned_df = changes.clean_deliveries(spark, str(path), SALARY_HISTORY)
    assert rows(cleaned_df, "delivery", "id", "change_reason", "stock_options") == [
        ("new", "s", "Unknown", 5),
        ("old", "s", "Raise", 0),
    ]

"""Test stored table round trips, partition rewrites and failure recovery."""

from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest

from smeltery.operators.merging import replace_keys, upsert
from smeltery.session import run_concurrently, session_defaults, session_settings
from smeltery.sources import folders
from smeltery.sources.tables import IncompleteTableError, RowCounts, StoredTable
from smeltery.sources.workspace import (
    Workspace,
    materialize,
    owning_workspace,
    shared_folder,
)
from tests.support import assert_same_rows, data_files, rows

EDGE_CASE_NAMES = [
    "a/b",
    "c=d",
    "50%",
    "%41",
    " pad ",
    "x:y*?",
    "{[#]}",
    "it's",
    "two\nlines",
    "森😀",
    "007",
    None,
]


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"))


@pytest.fixture
def people(spark, table) -> StoredTable:
    records = [
        ("a", "old", 1),
        ("a", "copy", 2),
        ("b", "old", 2),
        ("c", "old", 3),
        ("c", "old", 3),
    ]
    table.write(
        spark.createDataFrame(records, "id string, name string, day int"), ["day"]
    )
    return table


def make_changes(spark, *records):
    return spark.createDataFrame(
        records, "id string, name string, day int, version int"
    )


def test_partition_columns_preserve_values_types_and_order(spark, table):
    records = [(name, None, i) for i, name in enumerate(EDGE_CASE_NAMES)]
    input_df = spark.createDataFrame(records, "name string, review boolean, n int")
    assert table.write(input_df, ["review", "name"]) == RowCounts(
        len(records), len(records)
    )
    assert table.read().dtypes == input_df.dtypes
    assert_same_rows(table.read().collect(), records)
    keys = rows(table.partitions_of(input_df))
    assert len(keys) == len(records) and all(
        Path(table.folder_of(*key)).is_dir() for key in keys
    )


def test_read_partitions_prunes_unselected_partitions(people):
    for file in data_files(f"{people.path}/day=3"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        Path(people.path, "day=3", file).write_text("not Parquet")
    partitions_df = materialize(
        people.partitions_of(people.spark.sql("SELECT 1 AS day")), "test"
    )
    assert rows(people.read_partitions(partitions_df)) == [("a", "old", 1)]


def test_write_overwrites_all_partitions_even_in_dynamic_mode(spark, people):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        people.write(make_changes(spark, ("z", "new", 9, 1)), ["day"])
    assert rows(people.read()) == [("z", "new", 9, 1)]


def test_write_reports_counts_when_all_rows_are_filtered_out(spark, table):
    counts = table.write(
        spark.range(5).selectExpr("id", "1 AS day", "false AS ok"), ["day"], keep="ok"
    )
    assert (counts.read, counts.dropped, counts.written) == (5, 5, 0)
    assert table.read().columns == ["id", "day"] and table.read().isEmpty()


def test_write_splits_only_skewed_partitions_across_tasks(spark, table):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "uuid() AS id", "least(id, 3) AS day"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        table.write(skewed_df, ["day"])
    assert len(data_files(f"{table.path}/day=3")) >= 4
    assert len(data_files(f"{table.path}/day=1")) == 1


def test_failed_initial_write_leaves_table_incomplete(spark, table):
    with pytest.raises(Exception, match="broken"):
        table.write(
            spark.range(100).selectExpr("IF(id = 99, raise_error('broken'), id) AS id")
        )
    assert not table.is_complete()
    with pytest.raises(IncompleteTableError):
        table.read()


def test_write_does_not_overwrite_non_table_paths(spark, people, tmp_path):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep me")
    for non_table_path in (tmp_path, notes_file):
        with pytest.raises(FileExistsError):
            StoredTable(spark, str(non_table_path)).write(spark.range(1))
    assert notes_file.read_text() == "keep me" and people.is_complete()


def test_reads_table_written_by_plain_spark(spark, table):
    spark.range(2).write.parquet(table.path)
    assert rows(table.read()) == [(0,), (1,)]


def test_upsert_rewrites_only_changed_partitions(spark, people):
    unchanged_files = data_files(f"{people.path}/day=3")
    updates_df = make_changes(
        spark, ("a", "moved", None, 2), ("a", "stale", 3, 1), ("d", "added", 2, 1)
    )
    assert upsert(people, updates_df, "id", ["version"]) == 2
    expected = [
        ("a", "moved", None, 2),
        ("b", "old", 2, None),
        ("c", "old", 3, None),
        ("c", "old", 3, None),
        ("d", "added", 2, 1),
    ]
    assert rows(people.read()) == expected
    assert rows(spark.read.parquet(people.path), "id", "name", "day") == [
        row[:3] for row in expected
    ]
    assert data_files(f"{people.path}/day=3") == unchanged_files

    files = data_files(people.path)
    assert upsert(people, updates_df, "id", ["version"]) == 0
    assert (
        upsert(people, make_changes(spark, ("a", "late", 1, 1)), "id", ["version"]) == 0
    )
    assert data_files(people.path) == files


def test_upsert_rejects_type_changes_and_unpartitioned_tables(spark, people, tmp_path):
    updates_df = make_changes(spark, ("a", "new", 1, 1))
    with pytest.raises(ValueError, match="retypes"):
        upsert(
            people,
            updates_df.selectExpr("id", "name", "bigint(day) AS day", "version"),
            "id",
            ["version"],
        )
    unpartitioned_table = StoredTable(spark, str(tmp_path / "flat"))
    unpartitioned_table.write(people.read())
    with pytest.raises(ValueError, match="no partitions"):
        upsert(unpartitioned_table, updates_df, "id", ["version"])
    assert rows(unpartitioned_table.read()) == rows(people.read())


def test_replace_keys_moves_rows_out_of_partitions_with_edge_case_names(spark, table):
    input_df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_NAMES)), "id int, name string"
    )
    table.write(input_df, ["name"])
    replace_keys(
        table, input_df.select("id"), input_df.selectExpr("id", "'plain' AS name")
    )
    assert rows(table.read()) == [(i, "plain") for i in range(len(EDGE_CASE_NAMES))]


@pytest.mark.parametrize(
    "last_marker", ["change.json", "_layout.json", "applied.json", None]
)
def test_interrupted_upsert_completes_on_retry(spark, people, monkeypatch, last_marker):
    write_marker = folders.write_marker

    def interrupt_marker_write(session, path, content):
        if last_marker and path.endswith(last_marker):
            write_marker(session, path, None)
            raise KeyboardInterrupt
        write_marker(session, path, content)

    updates_df = make_changes(spark, ("a", "moved", 4, 1))
    with monkeypatch.context() as patch, (
        pytest.raises(KeyboardInterrupt) if last_marker else nullcontext()
    ):
        patch.setattr(folders, "write_marker", interrupt_marker_write)
        upsert(people, updates_df, "id", ["version"])
    assert people.is_complete() == (last_marker in ("change.json", None))
    if not people.is_complete():
        # An interrupted Spark commit can also lose the unchanged rows in a partition.
        people.spark.range(0).write.parquet(f"{people.path}/day=2", mode="overwrite")

    upsert(people, updates_df, "id", ["version"])
    assert rows(people.read(), "id", "day") == [("a", 4), ("b", 2), ("c", 3), ("c", 3)]


def test_workspace_uses_shared_folder_and_deletes_only_its_own_paths(spark, people):
    with Workspace(spark, "test") as workspace:
        saved = workspace.save(spark.range(10), counting="id < 3")
        assert saved.path.startswith(shared_folder(spark))
        assert (saved.counted, saved.rows.count()) == (3, 10)
        for external_path in (
            people.path,
            f"{workspace.path}/../other",
            f"{workspace.path}-other",
        ):
            with pytest.raises(PermissionError):
                workspace.remove(external_path)
    assert not folders.exists(spark, workspace.path)
    assert people.read().count() == 5


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_defaults_preserve_explicit_settings_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def fail_on_marker_write(patch, marker: str) -> None:
    write_marker = folders.write_marker

    def interrupt_marker_write(session, path, content):
        if path.endswith(marker):
            raise KeyboardInterrupt
        write_marker(session, path, content)

    patch.setattr(folders, "write_marker", interrupt_marker_write)


def test_failed_overwrite_preserves_existing_data(spark, people):
    before = rows(people.read())
    with pytest.raises(Exception, match="broken"):
        people.write(
            spark.range(100).selectExpr("IF(id = 99, raise_error('broken'), id) AS id")
        )
    assert rows(people.read()) == before


@pytest.mark.parametrize(
    "name", ["x" * 251, "/" * 84, "é" * 126], ids=["long", "encoded", "wide"]
)
def test_oversized_partition_value_is_rejected_without_modifying_table(
    spark, table, name
):
    table.write(spark.createDataFrame([(1, name[1:])], "id int, name string"), ["name"])
    oversized_df = spark.createDataFrame([(2, name)], "id int, name string")
    for write_operation in (
        lambda: table.write(oversized_df, ["name"]),
        lambda: table.write(oversized_df, ["name"], staged=False),
        lambda: table.replace_partitions(oversized_df),
        lambda: table.append(oversized_df),
    ):
        with pytest.raises(Exception, match="partition column name is too long"):
            write_operation()
        assert rows(table.read()) == [(1, name[1:])]


@pytest.mark.parametrize("marker", ["change.json", "_layout.json", "applied.json"])
def test_interrupted_append_and_overwrite_are_atomic(people, monkeypatch, marker):
    is_committed = marker != "change.json"
    new_df = people.spark.sql("SELECT 'z' id, 'new' name, 3 day")
    files = data_files(people.path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_on_marker_write(patch, marker)
        people.append(new_df, notes={"load": 1})
    people.recover()
    assert people.row_count() == people.read().count() == 5 + is_committed
    assert bool(people.notes) == is_committed and files <= data_files(people.path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_on_marker_write(patch, marker)
        people.write(people.read().filter("day = 2"), ["day"])
    assert people.is_complete() != is_committed
    people.recover()
    assert people.row_count() == people.read().count() == (2 if is_committed else 5)


def test_changes_since_returns_logged_changes_or_none_if_unavailable(spark, people):
    initial_version = people.mark
    assert people.changes_since() is None
    upsert(
        people, make_changes(spark, ("b", "second", 2, 1)), "id", ["version"], ["name"]
    )
    intermediate_version = people.mark
    upsert(
        people, make_changes(spark, ("b", "third", 2, 2)), "id", ["version"], ["name"]
    )
    assert rows(people.changes_since(intermediate_version)) == [("second",), ("third",)]
    assert set(rows(people.changes_since(initial_version))) == {
        ("old",),
        ("second",),
        ("third",),
    }
    upsert(people, make_changes(spark, ("b", "unrecorded", 2, 3)), "id", ["version"])
    assert people.changes_since(intermediate_version) is None


def test_owning_workspace_cleans_up_temporary_data_from_all_threads(spark):
    with owning_workspace(spark) as workspace:
        dfs = run_concurrently(
            spark, lambda n: materialize(spark.range(n), "test"), [1, 2]
        )
        assert all(
            folders.contains_path(spark, workspace.path, df.inputFiles()[0])
            for df in dfs
        )
    assert not folders.exists(spark, workspace.path)
    assert not folders.contains_path(
        spark, workspace.path, Workspace(spark, "later").path
    )

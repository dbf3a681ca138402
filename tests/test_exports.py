"""Tests for reading and writing export files. Malformed inputs are synthetic."""

import json
import random

import pytest

from smeltery.session import session_settings
from smeltery.sources.exports import UnsupportedFormatError, read_export, write_export
from tests.support import assert_same_rows, rows


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(4)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "😀",
        "\x00",
        "\ufeff",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(count)]


@pytest.mark.parametrize("suffix", ["csv", "json", "parquet"])
def test_round_trip_preserves_edge_case_strings(spark, tmp_path, suffix):
    texts = [*make_edge_case_texts(2000), "x" * 50_000]
    records = [*zip(texts, reversed(texts), strict=True), (None, "a"), (None, None)]
    path = str(tmp_path / f"texts.{suffix}")
    write_export(
        spark.createDataFrame(records, "a string, b string"), path, rows_per_file=100
    )
    assert_same_rows(read_export(spark, path).collect(), records)
    assert_same_rows(
        read_export(spark, path, {"a": "string", "b": "string"}).collect(), records
    )


@pytest.mark.parametrize("count", [1, 9, 10, 11, 30])
def test_each_json_file_is_one_array_within_row_limit(spark, tmp_path, count):
    path = tmp_path / "numbers.json"
    write_export(
        spark.range(0, 2 * count, numPartitions=2), str(path), rows_per_file=10
    )
    files = [json.loads(part.read_text()) for part in path.glob("part-*")]
    assert max(map(len, files)) <= 10
    assert sorted(record["id"] for file in files for record in file) == list(
        range(2 * count)
    )


@pytest.mark.parametrize("suffix", ["csv", "json"])
def test_large_line_delimited_file_is_split_across_partitions(spark, tmp_path, suffix):
    path = str(tmp_path / f"numbers.{suffix}")
    write_export(spark.range(0, 5000, numPartitions=1), path, multiline=False)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        numbers_df = read_export(spark, path, {"id": "int"}, multiline=False)
        actual = rows(numbers_df, "id", "spark_partition_id()")
    assert [number for number, _ in actual] == list(range(5000))
    assert len({partition_id for _, partition_id in actual}) > 4


def test_json_round_trip_preserves_typed_values(spark, tmp_path):
    columns = {"n": "int", "x": "float", "b": "boolean"}
    floats = [4.1, 1e-30, -3e38, float("nan"), float("inf"), None]
    df = spark.createDataFrame(
        [(-(2**31), x, True) for x in floats], "n int, x float, b boolean"
    )
    path = str(tmp_path / "typed.json")
    write_export(df, path)
    assert_same_rows(read_export(spark, path, columns).collect(), df.collect())


@pytest.mark.usefixtures("either_ansi_mode")
def test_csv_schema_is_applied_by_position(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_bytes(b'Name,Age\r\n"Ada ""A""",36\r\nBo,old,surplus\r\n\r\nCy\r\n')
    people_df = read_export(spark, str(path), {"name": "string", "age": "int"})
    assert rows(people_df) == [('Ada "A"', 36), ("Bo", None), ("Cy", None)]


@pytest.mark.usefixtures("either_ansi_mode")
def test_json_type_mismatch_nulls_field_and_keeps_record(spark, tmp_path):
    path = tmp_path / "people.json"
    ages = [36, "40", 12.5, True, [1], {"name": "inner"}, 2**31]
    path.write_text(json.dumps([{"age": age, "name": 7} for age in ages], indent=1))
    people_df = read_export(spark, str(path), {"name": "string", "age": "int"})
    assert rows(people_df) == [*[("7", None)] * 6, ("7", 36)]


def test_reading_truncated_json_export_raises(spark, tmp_path):
    path = tmp_path / "people.json"
    path.write_text('[{"name": "Ada"}, {"name": "B')
    with pytest.raises(Exception, match="people.json"):
        read_export(spark, str(path), {"name": "string"}).collect()


@pytest.mark.parametrize("name", ["data.xyz", "data.CSV", "data.json.tmp", "csv"])
def test_unsupported_extension_raises_with_file_name(spark, name):
    with pytest.raises(UnsupportedFormatError, match=name):
        read_export(spark, f"folder/{name}")

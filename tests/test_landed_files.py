"""Tests comparing landed file parsing with Python's parsers. Malformed files are synthetic."""

import csv
import io
import json
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from smeltery.company import CLIENTS, DEPARTMENTS, EMPLOYEES, TASKS
from smeltery.definitions import get_definition_sql
from smeltery.lake import Lake
from smeltery.plans.intake import queries
from smeltery.streaming.queries import stream_employee_files
from tests.support import (
    add_extracts,
    assert_matches_sql,
    assert_same_rows,
    make_employee,
    rows,
)

VALID_EMPLOYEE_FIELDS = json.dumps(make_employee("e")).strip("{}")
EDGE_CASE_JSON = [
    *(
        "",
        " \n",
        "[]",
        "{}",
        "[{}, {}]",
        "null",
        "3",
        '"text"',
        "[1]",
        "[null]",
        '[{"id": "a"}, 1]',
    ),
    *(
        '[[{"id": "a"}]]',
        '{"id": "a"} {"id": "b"}',
        '{"id": "a"}, {"id": "b"}',
        "[], []",
        "[{}]]",
    ),
    *(
        '[{"id": "a"}] x',
        '[{"id": "a"},]',
        '[{"id": "a"}, {"id": "b',
        '[{"id": "a"}',
        "{'id': 'a'}",
    ),
    *(
        '{"tags": ["a"',
        '{"estimated_hours": [1,',
        '{"estimated_hours": 01}',
        '{"id": "a\tb"}',
    ),
    '{"id": "first", "id": "last", "estimated_hours": 1, "estimated_hours": "2", "ID": "upper"}',
    '{"id": "x", "actual_hours": 4, "actual_hours": null, "new": {"k": 1, "k": 2}, "": 1}',
    '{"a \\"quoted\\" name": " ", " padded ": "\\""}',
    '{"id": "", "name": 3, "status": true, "tags": ["a", null], "description": "\\u00e9\\"\\\\"}',
    '[{"estimated_hours": 1.0}, {"estimated_hours": 2147483648}, {"estimated_hours": -7}]',
    '[{"big": 9223372036854775808, "whole": 1, "mixed": 1, "blank": "", "exponent": 1e2},'
    ' {"big": 1, "whole": "", "mixed": "1", "blank": null, "text": "[1]", "yes": false}]',
    f'{{{VALID_EMPLOYEE_FIELDS}, "skills": [ ], "performance_score": "4", "is_manager": "true", "salary": 1e3}}',
    f'[{{{VALID_EMPLOYEE_FIELDS}, "skills": ["Go"], "performance_score": 4, "is_manager": true, "salary": 10}}]',
    f'{{{VALID_EMPLOYEE_FIELDS}, "performance_score": "Infinity", "is_manager": 1, "salary": {{"id": 1}}}}',
]
EDGE_CASE_CSV = [
    "",
    " \n \n",
    "h",
    "h\n",
    "\n\nh\n\na\n",
    'h\n""\n \n,\n',
    'h\na"b,c"d\n',
    "h\n#a,\\\n",
]


def random_csv(rng: random.Random) -> str:
    fragments = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\\",
        " ",
        "\t",
        "a",
        "é",
        "😀",
        "1",
        "-2",
        ".5",
        "e3",
        "NaN",
    ]
    fragments += ["\r", "\x00", "#", "\ufeff"]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    for _ in range(20):
        num_fields = rng.choice([0, 1, 15, 21, 21, 25])
        writer.writerow(
            "".join(rng.choices(fragments, k=rng.randint(0, 3)))
            for _ in range(num_fields)
        )
    return buffer.getvalue()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("test_data") / "sf0.1")
    rng = random.Random(5)
    long_field = 'h\n"' + 'x""\n' * 100_000 + '",b\n'
    csv_contents = [*EDGE_CASE_CSV, long_field, *(random_csv(rng) for _ in range(30))]
    files = {
        "tasks/a.JSON": "{}",
        "tasks/a.json.tmp": "{}",
        "tasks/a.parquet": "",
        "Tasks/a.json": "{}",
    }
    for folder in ("departments", "clients"):
        files |= {
            f"{folder}/day/{index}.csv": text for index, text in enumerate(csv_contents)
        }
    for folder in ("employees", "tasks"):
        files |= {
            f"{folder}/day/{index}.json": text
            for index, text in enumerate(EDGE_CASE_JSON)
        }
    landed_files = [
        {"path": path, "content": content} for path, content in files.items()
    ]
    return add_extracts(tmp_path_factory.mktemp("landed"), bronze_files=landed_files)


def read_landed_files(
    data_dir: str, prefix: str = "", suffix: str = ""
) -> dict[str, str]:
    landed_files = pq.read_table(f"{data_dir}/bronze_files.parquet").to_pylist()
    return {
        file["path"]: file["content"]
        for file in landed_files
        if file["path"].startswith(prefix) and file["path"].endswith(suffix)
    }


def csv_records(content: str) -> list[list[str]]:
    csv.field_size_limit(10**7)
    records = [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ]
    return records[1:] if content.strip() else []


def json_objects(content: str) -> list[dict] | None:
    try:
        value = json.loads(content) if content.strip() else []
    except json.JSONDecodeError:
        return None
    objects = value if isinstance(value, list) else [value]
    return objects if all(isinstance(item, dict) for item in objects) else None


def csv_value(text: str, kind: str) -> object:
    if kind == "int":
        is_int32 = re.fullmatch(r"[+-]?\d+", text) and -(2**31) <= int(text) < 2**31
        return int(text) if is_int32 else None
    if kind == "float":
        float_match = re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*|NaN", text
        )
        return float(np.float32(text)) if float_match else None
    return text or None


def coerce_json_value(value: object, kind: str) -> object:
    if kind == "string":
        serialized = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return value if value is None or isinstance(value, str) else serialized
    if kind == "int":
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    return (
        value if type(value) in ((int, float) if kind == "float" else (bool,)) else None
    )


def test_read_by_extension_reports_status_of_every_file(spark, data_dir):
    def build_expected_row(path: str, content: str) -> tuple:
        suffix = path.rpartition(".")[2]
        if suffix not in ("csv", "json", "parquet"):
            return path, None, "unsupported", None
        records = {"csv": csv_records, "json": json_objects}.get(
            suffix, lambda _: None
        )(content)
        return (
            path,
            suffix,
            *(("corrupt", None) if records is None else ("read", len(records))),
        )

    expected = [
        build_expected_row(*file) for file in read_landed_files(data_dir).items()
    ]
    assert_same_rows(queries.read_by_extension(spark, data_dir).collect(), expected)


@pytest.mark.usefixtures("either_ansi_mode")
@pytest.mark.parametrize(
    "query, spec",
    [(queries.scan_csv_multiline, DEPARTMENTS), (queries.scan_csv_typed, CLIENTS)],
)
def test_csv_scan_matches_python_parser(spark, data_dir, query, spec):
    data_types = list(spec.columns.values())
    expected = [
        (path, *map(csv_value, record + [""] * len(data_types), data_types))
        for path, content in read_landed_files(
            data_dir, f"{spec.silver_name}/", ".csv"
        ).items()
        for record in csv_records(content)
    ]
    parsed_df = query(spark, data_dir)
    assert parsed_df.dtypes == [("path", "string"), *spec.columns.items()]
    assert_same_rows(parsed_df.collect(), expected)


@pytest.mark.usefixtures("either_ansi_mode")
def test_json_scan_parses_records_and_quarantines_corrupt_files(
    spark, data_dir, tmp_path
):
    records_by_path = {
        path: json_objects(text)
        for path, text in read_landed_files(data_dir, "tasks/", ".json").items()
    }
    expected = [
        (
            path,
            *(
                coerce_json_value(record.get(name), kind)
                for name, kind in TASKS.columns.items()
            ),
        )
        for path, records in records_by_path.items()
        for record in records or []
    ]
    parsed_df = queries.scan_json_typed(spark, data_dir, str(tmp_path))
    assert parsed_df.dtypes == [("path", "string"), *TASKS.columns.items()]
    assert_same_rows(parsed_df.collect(), expected)
    corrupt_df = (
        Lake(spark, str(tmp_path)).table("quarantine", "corrupt_task_files").read()
    )
    assert rows(corrupt_df) == sorted(
        (path,) for path, records in records_by_path.items() if records is None
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_json_schema_inference(spark, data_dir):
    def infer_type(value: object) -> str:
        if type(value) is int:
            return "bigint" if -(2**63) <= value < 2**63 else "double"
        type_names = {
            bool: "boolean",
            list: "array",
            dict: "struct",
            float: "double",
            str: "string",
        }
        return type_names[type(value)]

    def infer_common_type(values: list) -> str:
        data_types = {infer_type(value) for value in values if value != ""}
        return (
            data_types.pop()
            if len(data_types) == 1
            else (
                "double"
                if data_types
                == {
                    "bigint",
                    "double",
                }
                else "string"
            )
        )

    schemas = {"employees": EMPLOYEES.columns, "tasks": TASKS.columns}
    record_counts = Counter()
    field_values = defaultdict(list)
    for source in schemas:
        for content in read_landed_files(data_dir, f"{source}/", ".json").values():
            for record in json_objects(content) or []:
                record_counts[source] += 1
                for name, value in record.items():
                    field_values[source, name] += [] if value is None else [value]
    expected = [
        (
            source,
            name,
            infer_common_type(values),
            record_counts[source],
            len(values),
            name in schemas[source],
        )
        for (source, name), values in field_values.items()
    ]
    assert_same_rows(queries.scan_json_inferred(spark, data_dir).collect(), expected)


def test_streamed_employee_files_are_loaded_into_silver(spark, data_dir, tmp_path):
    contents = read_landed_files(data_dir, "employees/", ".json")
    records_by_path = {
        path: json_objects(content) for path, content in contents.items()
    }
    parsed_records = [
        {
            name: coerce_json_value(record.get(name), kind)
            for name, kind in EMPLOYEES.columns.items()
        }
        for records in records_by_path.values()
        for record in records or []
    ]
    extracts_dir = add_extracts(
        tmp_path / "parsed", employees=parsed_records, employee_updates=[]
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    silver_df = stream_employee_files(spark, data_dir, lake.root)
    assert {path for (path,) in rows(silver_df, "path")} <= {
        path for path in records_by_path if records_by_path[path]
    }
    assert_matches_sql(
        silver_df.drop("path", "received_at"),
        get_definition_sql("silver_employees"),
        extracts_dir,
    )
    corrupt_df = lake.table("quarantine", "corrupt_employee_files").read()
    assert rows(corrupt_df) == sorted(
        (path,) for path, records in records_by_path.items() if records is None
    )


def test_json_numbers_in_string_columns_keep_original_format(spark, tmp_path):
    literals = [
        "1.50",
        "1e2",
        "-0",
        "-1.0E-2",
        "12345678901234567890.10",
        '[1.50,{"a":2e0},"3.0]"]',
    ]
    expected_by_literal = {text: text for text in literals} | {
        '"a\\": 1.50,"': 'a": 1.50,'
    }
    records = (
        f'{{{VALID_EMPLOYEE_FIELDS}, "name": {text}, "position": {text}}}'
        for text in expected_by_literal
    )
    malformed = [
        '{"name": 01.5}',
        '{"name": 1.}',
        "{1.5: 1}",
        '{"name": 1.5 2.5}',
        '{"name": +1.5}',
    ]
    files = [
        {"path": f"{folder}/{index}.json", "content": content}
        for index, content in enumerate([*records, *malformed])
        for folder in ("tasks", "employees")
    ]
    extracts_dir = add_extracts(tmp_path, bronze_files=files)
    expected = sorted(zip(expected_by_literal.values()))
    assert rows(queries.scan_json_typed(spark, extracts_dir), "name") == expected
    assert rows(stream_employee_files(spark, extracts_dir), "position") == expected

"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from smeltery.company import EMPLOYEE_UPDATES, LANDED_FILES, SOURCES, TASK_UPDATES

PROCESSING_TIME_COLUMNS = ("received_at", "gold_processed_at")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}

RAW_COLUMNS = {
    **{
        table.name: table.raw_columns
        for table in (*SOURCES, EMPLOYEE_UPDATES, TASK_UPDATES, LANDED_FILES)
    },
    "events": {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
}


def make_department(id: str, **overrides) -> dict:
    return {"id": id, "manager_id": "boss", "name": id, "region": "North", **overrides}


def make_employee(id: str, department_id: str = "d1", **overrides) -> dict:
    required = {
        "employment_type": "Full-time",
        "education": "PhD",
        "hire_date": "2020-01-01",
    }
    return {"id": id, "department_id": department_id, **required, **overrides}


def make_task(
    id: str, project_id: str = "p1", assigned_to: str = "e1", **overrides
) -> dict:
    keys = {"id": id, "project_id": project_id, "assigned_to": assigned_to}
    return {**keys, "created_date": "2024-01-01", **overrides}


def make_project(
    id: str, department_id: str = "d1", client_id: str = "c1", **overrides
) -> dict:
    return {
        "id": id,
        "department_id": department_id,
        "client_id": client_id,
        **overrides,
    }


def make_client(id: str, **overrides) -> dict:
    return {"id": id, "account_manager_id": "e1", **overrides}


def make_pay_change(
    employee_id: str, day: str, salary: int, department_id: str = "d1", **overrides
) -> dict:
    keys = {"employee_id": employee_id, "department_id": department_id}
    change = {
        "effective_date": date.fromisoformat(day),
        "salary": salary,
        "currency": "EUR",
    }
    return {"id": f"{employee_id} {day}", **keys, **change, **overrides}


def update(update_id: int, day: int, record: Mapping) -> dict:
    return {"update_id": update_id, "changed_at": datetime(2025, 7, day), **record}


def add_extracts(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append a Parquet file to each named extract in ``folder``. Omitted columns are null."""
    for name, records in tables.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in RAW_COLUMNS[name].items()}
        )
        extract_dir = folder / f"{name}.parquet"
        extract_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(records), schema),
            extract_dir / f"{uuid4().hex}.parquet",
        )
    return str(folder)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in ``folder``."""
    connection = duckdb.connect()
    for extract in Path(folder).glob("*.parquet"):
        files = extract / "*.parquet" if extract.is_dir() else extract
        connection.read_parquet(str(files)).create_view(extract.stem)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting the given SQL expressions or all columns."""
    return _sort_rows((df.selectExpr(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that ``df`` has the schema and rows of a DuckDB query over the extracts in ``folder``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_same_rows(df.collect(), expected.fetchall())


def data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of a table's Parquet data files. A rewrite always changes them."""
    relative_paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*.parquet")
    )
    return {str(path) for path in relative_paths if not path.parts[0].startswith("_")}


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_checks_concurrently(
    request, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` in a thread pool for the ``name`` of each test that uses the calling fixture.

    Small Spark jobs leave most cores idle, so this speeds up the modules that cover every query.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (0, str(value))
        return (1, str(value) if isinstance(value, (list, dict)) else value)

    return sorted(map(tuple, records), key=lambda record: tuple(map(sort_key, record)))

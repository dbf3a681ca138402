"""Test the cleaning steps and the rules that configure them."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from smeltery.company import SOURCES, TASKS
from smeltery.functions.missing import PLACEHOLDERS
from smeltery.lake import Extracts
from smeltery.operators import cleaning
from smeltery.plans.silver import audit
from smeltery.plans.silver.jobs import format_dates_as_strings
from smeltery.plans.silver.queries import silver_new_source_by_rules
from smeltery.rules import Defaults, TableSpec
from smeltery.session import session_settings
from tests.awkward import write_edge_case_extracts
from tests.support import add_extracts, assert_same_rows, rows, make_task

pytestmark = pytest.mark.usefixtures("either_ansi_mode")

NOON = datetime(2025, 1, 1, 12)
ORDERS = TableSpec.from_config(
    {
        "name": "orders",
        "export": "orders.csv",
        "date_column": "placed on",
        "columns": {
            "order.id": "string",
            "placed on": "string",
            "items": "int",
            "note": "string",
        },
        "required": ["order.id"],
        "defaults": {"dates": ["placed on"], "integers": ["items"]},
        "dropped": ["note", "not there"],
    }
)


@pytest.fixture
def orders(spark):
    records = [
        ("a", "2024-03-09", "2", "x"),
        ("a", "2024-03-09", "2", "x"),
        ("b", "N/A", "2.5", None),
        ("c", "09/03/2024", None, None),
        ("N/A", "2024-03-09", "1", None),
        (None, None, None, None),
    ]
    return spark.createDataFrame(
        records, "a string, b string, c string, d string"
    ).toDF(*ORDERS.columns)


def test_to_silver_applies_table_spec_rules(orders):
    silver = cleaning.to_silver(orders, ORDERS, as_of=NOON)
    assert silver.columns == [
        "order.id",
        "placed on",
        "items",
        "received_at",
        *ORDERS.date_parts,
    ]
    assert rows(silver.drop("received_at")) == [
        ("a", "2024-03-09", 2, 2024, 3, 9),
        ("a", "2024-03-09", 2, 2024, 3, 9),
        ("b", "0000-01-01", 0, 0, 1, 1),
        ("c", "09/03/2024", 0, None, None, None),
    ]
    assert set(rows(silver, "string(received_at)")) == {("2025-01-01 12:00:00",)}


@pytest.mark.parametrize(
    "rule",
    [
        {"required": ["typo"]},
        {"defaults": Defaults(strings=["typo"])},
        {"defaults": Defaults(lists=["typo"])},
    ],
)
def test_rule_for_unknown_column_raises(orders, rule):
    with pytest.raises(ValueError, match="typo"):
        cleaning.to_silver(orders, replace(ORDERS, **rule))


def test_all_missing_value_variants_are_filled_or_dropped(spark):
    missing_values = [None, "", "   ", *PLACEHOLDERS]
    names = spark.createDataFrame(
        [(value,) for value in [*missing_values, " Ada "]], "name string"
    )
    filled = cleaning.fill_defaults(
        cleaning.normalize_missing(names), Defaults(strings=["name"])
    )
    assert rows(filled) == [(" Ada ",), *[("Unknown",)] * len(missing_values)]
    assert rows(cleaning.drop_incomplete_rows(names, ["name"])) == [(" Ada ",)]


def test_normalize_missing_preserves_non_string_values_except_nan(spark):
    select_list = (
        "0 AS n, false AS b, DATE '2024-01-01' AS d, struct('') AS s, array('') AS a"
    )
    df = spark.sql(f"SELECT {select_list}, float('nan') AS f")
    assert rows(cleaning.normalize_missing(df)) == [
        (0, False, date(2024, 1, 1), ("",), [""], None)
    ]


def test_defaults_are_cast_to_column_type(spark):
    schema = (
        "text string, whole bigint, real float, twice string, day date, flag boolean"
    )
    df = spark.createDataFrame([(None, None, float("nan"), None, None, None)], schema)
    defaults = Defaults(
        dates=["day"],
        floats=["text", "whole", "real", "twice"],
        strings=["twice"],
        booleans=["flag"],
        missing_date="1900-01-01",
    )
    filled = cleaning.fill_defaults(df, defaults)
    assert filled.dtypes == df.dtypes
    assert rows(filled) == [("0.0", 0, 0.0, "Unknown", date(1900, 1, 1), False)]


def test_clean_lists_filters_arrays_and_only_fills_string_columns(spark):
    records = [(None, None), ([], "[]"), (["b", None, " ", "N/A", "b"], '["a", " "]')]
    normalized = cleaning.normalize_missing(
        spark.createDataFrame(records, "real array<string>, text string")
    )
    filled = cleaning.clean_lists(normalized, ["real", "text", "absent"])
    expected = [
        ([], "Not available"),
        ([], "Not available"),
        (["b", "N/A", "b"], '["a", " "]'),
    ]
    assert_same_rows(filled.collect(), expected)


def test_cast_overflow_returns_null(spark):
    counts = spark.createDataFrame([(2**31,), (7,)], "n bigint")
    assert rows(cleaning.cast_columns(counts, {"n": "int", "absent": "int"})) == [
        (None,),
        (7,),
    ]


def test_audit_and_quarantine_account_for_all_rows(orders):
    assert rows(audit.audit_stages(orders, ORDERS)) == [
        ("fill", 4, 4, 0, 3),
        ("normalize", 6, 6, 0, 3),
        ("require", 6, 4, 2, 0),
    ]
    assert rows(audit.get_rejected_rows(orders, ORDERS)) == [
        (None, None, None, None, ["order.id"]),
        ("N/A", "2024-03-09", "1", None, ["order.id"]),
    ]


def test_invalid_dates_are_quarantined_with_raw_values(spark, tmp_path):
    raw_dates = {"good": "2024-3-9 10:00", "gap": "N/A", "bad": "2024-02-30"}
    folder = add_extracts(
        tmp_path,
        tasks=[
            make_task(id, created_date=raw_date) for id, raw_date in raw_dates.items()
        ],
    )
    silver = audit.to_silver_with_dates_quarantined(
        Extracts(spark, folder).raw(TASKS), TASKS
    )
    columns = [
        "id",
        "raw_created_date",
        "date_state",
        "created_date",
        "year_created_date",
    ]
    assert rows(silver, *columns) == [
        ("bad", "2024-02-30", "invalid", "0000-01-01", 0),
        ("gap", "N/A", "missing", "0000-01-01", 0),
        ("good", "2024-3-9 10:00", "valid", "2024-03-09", 2024),
    ]


def test_event_date_is_independent_of_session_time_zone(spark, tmp_path):
    event = {"event_id": 1, "user_id": 1, "ts": datetime(2025, 7, 1, 23, 59)}
    tokyo_settings = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "false",
    }
    with session_settings(spark, tokyo_settings):
        silver = silver_new_source_by_rules(
            spark, add_extracts(tmp_path, events=[event])
        )
        assert rows(silver, "event_date") == [("2025-07-01",)]


def test_cleaning_is_idempotent(spark, tmp_path):
    extracts = Extracts(spark, write_edge_case_extracts(tmp_path, seed=2))
    for spec in SOURCES:
        first_pass = cleaning.to_silver(extracts.raw(spec), spec, as_of=NOON)
        second_pass = cleaning.to_silver(first_pass, spec, as_of=NOON)
        assert_same_rows(
            format_dates_as_strings(second_pass).collect(),
            format_dates_as_strings(first_pass).collect(),
        )

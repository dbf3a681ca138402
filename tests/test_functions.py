"""Tests for scalar SQL expressions. Malformed inputs are synthetic."""

from datetime import date

import pytest

from smeltery.functions import parsing, text
from smeltery.functions.measures import Thresholds, percent
from smeltery.functions.missing import (
    PLACEHOLDERS,
    is_missing_or_empty,
    is_missing,
    resembles_placeholder,
)
from smeltery.functions.sql import literal, quote

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


def evaluate(spark, expression: str, values) -> dict:
    values_sql = ", ".join(f"string({literal(value)})" for value in values)
    return dict(
        spark.sql(
            f"SELECT v, {expression} FROM explode(array({values_sql})) AS t (v)"
        ).collect()
    )


def assert_evaluates_to(spark, expression: str, expected: dict) -> None:
    assert evaluate(spark, expression, expected) == expected


def test_quoting_preserves_literals_and_identifiers(spark):
    texts = [
        "it's",
        "back\\slash",
        "\\n",
        "${env:HOME}",
        "two\nlines",
        "'; DROP TABLE t; --",
        "😀",
    ]
    assert_evaluates_to(spark, "v", {value: value for value in texts})
    name = "a.b `c` d"
    assert spark.range(1).toDF(name).selectExpr(quote(name)).columns == [name]


def test_cleaning_and_profiling_differ_only_in_nan_case_sensitivity(spark):
    missing = dict.fromkeys([None, "", " ", " " * 40, *PLACEHOLDERS], True)
    present = dict.fromkeys(
        ["Null", "NA", " null ", "\t", "\xa0", "0", "Unknown", " " * 40 + "x"], False
    )
    assert_evaluates_to(
        spark,
        is_missing("v", "string"),
        {**missing, **present, "NAN": False, "Nan": False},
    )
    assert_evaluates_to(
        spark,
        is_missing_or_empty("v", "string"),
        {**missing, **present, "NAN": True, "Nan": True},
    )


def test_is_missing_supports_custom_placeholders(spark):
    custom_placeholders = ["-", "no value was given"]
    expected = {"-": True, "no value was given": True, " ": True, "N/A": False}
    assert_evaluates_to(spark, is_missing("v", "string", custom_placeholders), expected)
    assert_evaluates_to(spark, is_missing("v", "string", []), {"": True, "N/A": False})


def test_resembles_placeholder_ignores_only_case_spaces_and_tabs(spark):
    expected = {None: True, " nUll\t": True, "NA": True, "null\n": False, "nil": False}
    assert_evaluates_to(spark, resembles_placeholder("v"), expected)


def test_parses_valid_dates_and_nulls_invalid_dates(spark):
    valid_dates = {
        "2024-02-29": date(2024, 2, 29),
        "2024-1-5": date(2024, 1, 5),
        "\t2024-01-05\n": date(2024, 1, 5),
        "2024-01-05T23:59:59+09:00": date(2024, 1, 5),
        "2024-01-05 and\nmore": date(2024, 1, 5),
        "2024": date(2024, 1, 1),
        "2024-3": date(2024, 3, 1),
    }
    invalid_dates = [
        "2023-02-29",
        "31/01/2024",
        "2024/01/31",
        "20240-01-01",
        "+2024-1-01",
        "2024-1 x",
    ]
    invalid_dates += ["20240", "2024-01-05x", "2024-01-05\x01", "２０２４", "", None]
    expected = {**valid_dates, **dict.fromkeys(invalid_dates)}
    assert_evaluates_to(spark, parsing.readable_date("v"), expected)
    assert_evaluates_to(
        spark,
        parsing.parse_known_date("v"),
        {**expected, "0000-01-01": None, " 0000": None},
    )
    assert_evaluates_to(spark, f"year({parsing.readable_date('v')})", {"0000-01-01": 0})


def test_integer_parsing_truncates_without_precision_loss(spark):
    numbers = {
        "0.0": 0,
        "12.75": 12,
        "-12.75": -12,
        "-.5": 0,
        "5.": 5,
        " +7\n": 7,
        "007": 7,
    }
    numbers |= {"0." + "9" * 50: 0, "9223372036854775807.9": 2**63 - 1}
    invalid_values = [
        "9223372036854775808",
        "1,200",
        "$5",
        "CC12",
        "1e3",
        ".",
        "-",
        "1.2.3",
        "٣",
        None,
    ]
    assert_evaluates_to(
        spark,
        parsing.parse_truncated_integer("v"),
        {**numbers, **dict.fromkeys(invalid_values)},
    )


def test_safe_cast_is_stricter_than_builtin_cast(spark):
    integers = {"-2147483648": -(2**31), "+5": 5}
    invalid_integers = dict.fromkeys(["2147483648", "12.75", " 5", "5\n", "1e3"])
    assert_evaluates_to(
        spark, parsing.safe_cast("v", "string", "int"), {**integers, **invalid_integers}
    )
    floats = {" .5 ": 0.5, "1e3": 1000.0, "-2.E-1": -0.2}
    invalid_floats = dict.fromkeys(
        ["1f", "1d", "0x1p3", "Infinity", "inf", "nan", "0,5", "5%"]
    )
    assert_evaluates_to(
        spark, parsing.safe_cast("v", "string", "double"), {**floats, **invalid_floats}
    )


def test_parse_string_list(spark):
    valid_lists = {
        '["a", null, " ", "", "a", " b"]': ["a", "a", " b"],
        " [ 'x' ,\n 'y' ] ": ["x", "y"],
        '["\\u00e9\\"", "it\'s"]': ['é"', "it's"],
        "[" + ", ".join(['"a"'] * 20_000) + "]": ["a"] * 20_000,
    }
    invalid_or_empty = [
        "Not available",
        '["a"',
        "a; b",
        "[1]",
        '["a"] b',
        '[["a"]]',
        '{"a": "b"}',
        "[]",
        None,
    ]
    assert_evaluates_to(
        spark,
        parsing.parse_string_list("v"),
        {**valid_lists, **{value: [] for value in invalid_or_empty}},
    )


def test_emails_and_phones_are_normalized_or_nulled(spark):
    invalid_emails = dict.fromkeys(
        ["a@b", "@b.c", "a@@b.c", "a@b..c", "a@b.c.", "a\tb@c.d", "Unknown"]
    )
    assert_evaluates_to(
        spark,
        text.clean_email("v"),
        {"\tÉva@Host.Example\r\n": "Éva@host.example", **invalid_emails},
    )
    phones = {
        "+9 (99) 12-34": "9991234",
        "123456": None,
        "1" * 15: "1" * 15,
        "1" * 16: None,
    }
    assert_evaluates_to(spark, text.clean_phone("v"), phones)


def test_key_normalization_changes_only_ascii_characters(spark):
    assert_evaluates_to(
        spark,
        text.normalize_label("v"),
        {"In_Pro-gress \t": "inprogress", "É.X": "É.x"},
    )
    assert_evaluates_to(
        spark, text.normalize_name("v"), {"Acme, Inc.\n": "acmeinc", "É—😀 1": "É—😀1"}
    )


def test_ordinal_encode_requires_exact_match(spark):
    assert_evaluates_to(
        spark,
        text.ordinal_encode("v", ["low", "it's high"]),
        {"low": 1, "it's high": 2, "Low": 0, None: 0},
    )


def test_flag_thresholds_are_exclusive(spark):
    flag = Thresholds().flag(percent("int(v)", "1000"))
    assert_evaluates_to(
        spark,
        flag,
        {"100": "Green", "101": "Yellow", "300": "Yellow", "301": "Red", None: None},
    )
    with pytest.raises(ValueError):
        Thresholds(yellow=40, red=30)

"""Strict parsers for dates, numbers and lists stored as strings. Malformed scalars become null.

Spark's built-in casts also accept values such as ``1f``, ``Infinity`` or the year ``20240``, which
are data errors in an export, so each cast is guarded by a regex.
"""

from smeltery.functions.sql import literal

YEAR_ZERO = "0000-01-01"
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"^\s*+{_DECIMAL_PATTERN}\s*+\z"
_SCIENTIFIC_PATTERN = rf"^(?:\s*+{_DECIMAL_PATTERN}(?:[eE][+-]?\d++)?\s*+|NaN)\z"
_INTEGER_PATTERN = r"^[+-]?\d++\z"
_DATE_PATTERN = r"(?s)^\s*+\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*+)?)?)?\s*+\z"
_LIST_ITEM_PATTERN = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|null)\s*+"""
_LIST_PATTERN = (
    rf"^\s*+\[\s*+(?:{_LIST_ITEM_PATTERN}(?:,\s*+{_LIST_ITEM_PATTERN})*+)?\]\s*+\z"
)


def _if_matches(text: str, pattern: str, then_expr: str) -> str:
    return f"CASE WHEN {text} RLIKE {literal(pattern)} THEN {then_expr} END"


def readable_date(value: str, sql_type: str = "string") -> str:
    """Convert a date, a timestamp, or a ``yyyy[-M[-d[ time]]]`` string to a date."""
    date_expr = f"try_cast({value} AS date)"
    return (
        _if_matches(value, _DATE_PATTERN, date_expr)
        if sql_type == "string"
        else date_expr
    )


def parse_known_date(value: str, sql_type: str = "string") -> str:
    """Like :func:`readable_date`, but return null for year zero, the missing-date sentinel."""
    if sql_type == "string":
        return _if_matches(
            value, r"^(?!\s*+0000)" + _DATE_PATTERN, f"try_cast({value} AS date)"
        )
    return f"CASE WHEN year({value}) >= 1 THEN CAST({value} AS date) END"


def number(text: str) -> str:
    """Parse a double from an optional sign and digits with at most one decimal point."""
    return _if_matches(text, _NUMBER_PATTERN, f"try_cast({text} AS double)")


def parse_truncated_integer(text: str) -> str:
    """Like :func:`number`, but truncate to an exact 64-bit integer; null on overflow."""
    # Insert a zero after the sign so that inputs such as "-.5" still have an integer part.
    integer_part = rf"regexp_replace({text}, r'(?s)^\s*([+-]?)(\d*).*', '$10$2')"
    return _if_matches(text, _NUMBER_PATTERN, f"try_cast({integer_part} AS bigint)")


def safe_cast(value: str, source_type: str, target_type: str) -> str:
    """Cast the value to ``target_type``, returning null if it is malformed or out of range."""
    if source_type == target_type:
        return value
    cast_expr = f"try_cast({value} AS {target_type})"
    if source_type != "string":
        return cast_expr
    if target_type in INTEGER_TYPES:
        return _if_matches(value, _INTEGER_PATTERN, cast_expr)
    if target_type in FLOAT_TYPES:
        return _if_matches(value, _SCIENTIFIC_PATTERN, cast_expr)
    return readable_date(value) if target_type == "date" else cast_expr


def remove_blank_elements(array: str) -> str:
    """Remove null, empty and space-only elements, preserving order and duplicates."""
    return f"filter({array}, element -> trim(CAST(element AS string)) != '')"


def parse_string_list(text: str) -> str:
    """Parse the non-blank strings of a single- or double-quoted JSON array; empty if malformed."""
    elements = _if_matches(
        text,
        _LIST_PATTERN,
        remove_blank_elements(f"from_json({text}, 'array<string>')"),
    )
    return f"coalesce({elements}, array())"

"""Missing-value predicates for cleaning and profiling."""

from collections.abc import Sequence
from itertools import product

from smeltery.functions.sql import is_in

# Null placeholders written by source systems. Matching is case- and whitespace-sensitive.
PLACEHOLDERS = (
    "[]",
    "{}",
    "null",
    "NULL",
    "None",
    "N/A",
    "n/a",
    "nan",
    "NaN",
    "undefined",
    "UNDEFINED",
)

_NAN_CASE_VARIANTS = tuple(map("".join, product("nN", "aA", "nN")))
_LOOSE_PLACEHOLDER_PATTERN = (
    r"(?i)^[ \t]*+(?:\[\]|\{\}|null|none|n/a|na|nan|undefined)?[ \t]*+\z"
)


def is_missing(
    value: str, sql_type: str, placeholders: Sequence[str] = PLACEHOLDERS
) -> str:
    """Check whether cleaning treats the value as null: null, NaN, only spaces, or a placeholder."""
    if sql_type == "string":
        # Check the length first to avoid hashing ids and long strings.
        max_bytes = max(
            (len(placeholder.encode()) for placeholder in placeholders), default=0
        )
        is_placeholder = (
            f"octet_length({value}) <= {max_bytes} AND {is_in(value, placeholders)}"
        )
        return f"({value} IS NULL OR trim({value}) = '' OR ({is_placeholder}))"
    if sql_type in ("float", "double"):
        return f"({value} IS NULL OR isnan({value}))"
    return f"({value} IS NULL)"


def is_missing_or_empty(
    value: str, sql_type: str, placeholders: Sequence[str] = PLACEHOLDERS
) -> str:
    """Check for a missing value, an empty array or a case-insensitive 'nan'. Used in profiling."""
    if sql_type.startswith("array"):
        return f"({value} IS NULL OR size({value}) = 0)"
    return is_missing(value, sql_type, sorted({*placeholders, *_NAN_CASE_VARIANTS}))


def resembles_placeholder(text: str) -> str:
    """Check whether the string is null or resembles a placeholder, ignoring case and padding."""
    # Only short or padded strings can match, so skip the regex for the rest.
    is_candidate = (
        f"octet_length({text}) <= {max(map(len, PLACEHOLDERS))} OR {text} < '!' "
        rf"OR endswith({text}, ' ') OR endswith({text}, '\t')"
    )
    return f"({text} IS NULL OR (({is_candidate}) AND {text} RLIKE r'{_LOOSE_PLACEHOLDER_PATTERN}'))"

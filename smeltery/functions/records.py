"""Expressions that parse the full contents of a CSV or JSON file into records, inside the JVM."""

from collections.abc import Iterable, Mapping

from smeltery.functions.parsing import FLOAT_TYPES, INTEGER_TYPES
from smeltery.functions.sql import to_ddl, let, literal, is_in

# CSV quotes are escaped by doubling them; there is no other escape character.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Possessive quantifiers avoid backtracking and stack overflows on large files.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD_PATTERN = rf"(?!\r?\n|\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NON_FINITE = ("NaN", "Infinity", "-Infinity")

# Match JSON numbers whose original formatting would be lost in a parse/serialize round trip.
_EXPONENT_PATTERN = r"[eE][+-]?\d++"
_INEXACT_NUMBER_PATTERN = rf"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:{_EXPONENT_PATTERN})?|{_EXPONENT_PATTERN})|-0)(?=\s*+[,\]}}])"
_UNTIL_INEXACT_NUMBER_PATTERN = rf"""(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_INEXACT_NUMBER_PATTERN})[-\d][-+.\deE]*+)*+"""

# Prefix for a number encoded as a string. U+FDD0 is a noncharacter reserved for internal use.
_NUMBER_TAG = "\ufdd0number:"


def _is_blank(content: str) -> str:
    return rf"{content} RLIKE r'^\s*+\z'"


def split_csv_records(content: str) -> str:
    """Split CSV into records, skipping the header and empty lines but keeping quoted newlines."""
    records = f"regexp_extract_all({content}, {literal(_CSV_RECORD_PATTERN)}, 0)"
    return f"IF({_is_blank(content)}, array(), filter({records}, (record, place) -> place > 0))"


def parse_csv_fields(record: str, column_names: Iterable[str]) -> str:
    """Parse a record by position into a struct of strings; empty and missing fields are null."""
    schema = to_ddl(dict.fromkeys(column_names, "string"))
    options = ", ".join(
        literal(text) for option in CSV_QUOTING.items() for text in option
    )
    return f"from_csv({record}, {literal(schema)}, map({options}))"


def parse_json_objects(
    content: str, object_type: str = "struct<unread: string>"
) -> str:
    """Parse a blank file, a single object or an array of objects into an array; otherwise null.

    ``from_json`` ignores trailing content after the first value. To detect it, parse the content as
    the first element of a two-element array: the second is only reached if the first ends properly.
    """
    is_single_object = rf"{content} RLIKE r'^\s*+\{{'"
    wrapped = f"IF({is_single_object}, concat('[[', {content}, '],[]]'), concat('[', {content}, ',[]]'))"
    parsed = f"from_json({wrapped}, {literal(f'array<array<{object_type}>>')}, {_STRICT_JSON_OPTIONS})"
    is_well_formed = (
        "size(parsed) = 2 AND forall(parsed[0], element -> element IS NOT NULL) "
        f"AND (size(parsed[0]) = 1 OR NOT {is_single_object})"
    )
    objects = let("parsed", parsed, f"CASE WHEN {is_well_formed} THEN parsed[0] END")
    return f"IF({_is_blank(content)}, array(), {objects})"


def json_staging_types(columns: Mapping[str, str]) -> dict[str, str]:
    """Return types that accept any JSON value, so a type mismatch cannot corrupt the record."""
    return {
        name: "string" if sql_type == "string" else "variant"
        for name, sql_type in columns.items()
    }


def cast_json_value(value: str, sql_type: str, *, non_finite: bool = False) -> str:
    """Cast a field staged with :func:`json_staging_types` to ``sql_type``; null on type mismatch.

    With ``non_finite``, float types also accept the strings Spark writes for NaN and +/-Infinity.
    """
    if sql_type == "string":
        return value
    variant_type = f"schema_of_variant({value})"
    if sql_type in INTEGER_TYPES:
        is_compatible = f"{variant_type} = 'BIGINT'"
    elif sql_type in FLOAT_TYPES:
        is_allowed_non_finite = is_in(
            f"CAST({value} AS string)", _NON_FINITE if non_finite else ()
        )
        is_compatible = (
            f"{variant_type} NOT IN ('STRING', 'BOOLEAN') OR {is_allowed_non_finite}"
        )
    elif sql_type == "boolean":
        is_compatible = f"{variant_type} = 'BOOLEAN'"
    else:
        is_compatible = "true"
    return f"CASE WHEN {is_compatible} THEN try_cast({value} AS {sql_type}) END"


def quote_inexact_numbers(content: str) -> str:
    """Replace JSON numbers such as ``1.50`` with tagged strings so that parsing preserves their
    exact digits. Valid JSON stays valid, and invalid JSON stays invalid.
    """
    pattern = literal(
        rf"\G({_UNTIL_INEXACT_NUMBER_PATTERN})({_INEXACT_NUMBER_PATTERN})"
    )
    return f"""regexp_replace({content}, {pattern}, '$1"{_NUMBER_TAG}$2"')"""


def cast_quoted_json_value(value: str, sql_type: str) -> str:
    """Like :func:`cast_json_value`, for JSON preprocessed with :func:`quote_inexact_numbers`."""
    text = f"CAST({value} AS string)"
    is_number = f"startswith({text}, '{_NUMBER_TAG}')"
    number_text = f"substr({text}, {len(_NUMBER_TAG) + 1})"
    if sql_type in FLOAT_TYPES:
        return f"IF({is_number}, try_cast({number_text} AS {sql_type}), {cast_json_value(value, sql_type)})"
    if sql_type != "string":
        return cast_json_value(value, sql_type)
    return f"""CASE
        WHEN NOT contains({text}, '{_NUMBER_TAG}') THEN {text}
        WHEN {is_number} THEN {number_text}
        ELSE regexp_replace({text}, '"{_NUMBER_TAG}([^"]*)"', '$1') END"""


def parse_tagged_json_fields(content: str) -> str:
    """Parse each object into ``(key, value)`` strings, keeping the last of any duplicate keys.

    A space is inserted after every double quote before parsing. It is ignored between tokens, but
    at the start of a string it acts as a tag that distinguishes "40" from 40.
    """
    tagged_content = f"""replace({content}, '"', '" ')"""
    deduped_entries = """IF(
        size(array_distinct(map_keys(record))) = size(record),
        map_entries(record),
        filter(map_entries(record), (entry, place) ->
            NOT array_contains(slice(map_keys(record), place + 2, size(record)), entry.key)))"""
    return f"transform({parse_json_objects(tagged_content, 'map<string, string>')}, record -> {deduped_entries})"


def untag_json_key(tagged_key: str) -> str:
    """Restore a key from :func:`parse_tagged_json_fields` to its original form."""
    return f"""replace(substr({tagged_key}, 2), '" ', '"')"""


def infer_json_type(tagged_value: str) -> str:
    """Infer the SQL type of a :func:`parse_tagged_json_fields` value; 'empty' for empty strings."""
    return f"""CASE
        WHEN {tagged_value} IS NULL THEN NULL
        WHEN {tagged_value} = ' ' THEN 'empty'
        WHEN startswith({tagged_value}, ' ') THEN 'string'
        WHEN startswith({tagged_value}, '[') THEN 'array'
        WHEN startswith({tagged_value}, '{{') THEN 'struct'
        WHEN {tagged_value} IN ('true', 'false') THEN 'boolean'
        WHEN contains({tagged_value}, '.') OR try_cast({tagged_value} AS bigint) IS NULL THEN 'double'
        ELSE 'bigint' END"""

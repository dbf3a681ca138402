"""Batch and streaming parsers for files ingested as rows of ``path`` and ``content``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from smeltery.functions import records
from smeltery.functions.parsing import safe_cast
from smeltery.functions.sql import to_ddl, literal, named_columns, quote


def filter_files(files: DataFrame, folder: str, file_format: str) -> DataFrame:
    """Return the files under a top-level directory that have the format's lowercase extension."""
    prefix = literal(f"{folder}/")
    suffix = literal(f".{file_format}")
    return files.filter(f"startswith(path, {prefix}) AND endswith(path, {suffix})")


def parse_csv(files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse each CSV record after the header into ``path`` and typed fields matched by position.

    Short records are padded with nulls, extra fields are ignored and failed casts become null.
    """
    records_df = files.selectExpr(
        "path", f"explode({records.split_csv_records('content')}) AS record"
    )
    fields_df = records_df.selectExpr(
        "path", f"inline(array({records.parse_csv_fields('record', columns)}))"
    )
    casts = {
        name: safe_cast(quote(name), "string", dtype) for name, dtype in columns.items()
    }
    return fields_df.select("path", *named_columns(**casts))


def parse_json(files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse each JSON object into ``path`` and typed fields matched by name.

    Corrupt files produce no rows. Non-string values in a string column are kept as JSON text, with
    numbers in their original format.
    """
    object_type = f"struct<{to_ddl(records.json_staging_types(columns))}>"
    quoted_df = files.selectExpr(
        "path", f"{records.quote_inexact_numbers('content')} AS content"
    )
    staged_df = quoted_df.selectExpr(
        "path", f"inline({records.parse_json_objects('content', object_type)})"
    )
    casts = {
        name: records.cast_quoted_json_value(quote(name), dtype)
        for name, dtype in columns.items()
    }
    return staged_df.select("path", *named_columns(**casts))


def find_corrupt_json(files: DataFrame) -> DataFrame:
    """Return the paths of files that are not blank, a single JSON object or an array of objects."""
    return files.filter(f"{records.parse_json_objects('content')} IS NULL").select(
        "path"
    )

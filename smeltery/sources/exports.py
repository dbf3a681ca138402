"""Readers and writers for bronze exports in CSV, JSON and Parquet.

An export is a file or directory whose extension identifies its format. Multiline CSV and JSON files
are not splittable, so large multiline exports must be stored as a directory of files.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from smeltery.functions.parsing import safe_cast
from smeltery.functions.records import CSV_QUOTING, json_staging_types, cast_json_value
from smeltery.functions.sql import to_ddl, named_columns, quote
from smeltery.rules import Feed, TableSpec
from smeltery.sources import folders

FORMATS = ("csv", "json", "parquet")
ROWS_PER_TEXT_FILE = 20_000

_CSV_DIALECT = {"header": True, **CSV_QUOTING}
_Reader = DataFrameReader | DataStreamReader


class UnsupportedFormatError(ValueError):
    """Raised when a path does not have a supported extension."""


def detect_format(path: str) -> str:
    """Return the file format from a path's extension, which must be lowercase."""
    for file_format in FORMATS:
        if path.rstrip("/").endswith(f".{file_format}"):
            return file_format
    raise UnsupportedFormatError(f"{path} does not end in .csv, .json or .parquet")


def read_export(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read an export in the format indicated by its extension.

    Without ``columns``, CSV columns are strings and other schemas are inferred. With ``columns``,
    fields are matched by position for CSV and by name otherwise, and CSV or JSON values of the
    wrong type become null. Truncated JSON fails the read so it is not mistaken for a smaller export.
    """
    return _READERS[detect_format(path)](
        spark.read.option("multiLine", multiline), path, columns
    )


def read_source(spark: SparkSession, path: str, table: TableSpec | Feed) -> DataFrame:
    """Read an export using the table's raw schema and multiline setting."""
    return read_export(spark, path, table.raw_columns, table.multiline)


def stream_source(
    spark: SparkSession,
    path: str,
    table: TableSpec | Feed,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`read_source`, but read the export as a file stream."""
    # By default, a stream skips files that are over a week older than the newest file it has seen.
    reader = spark.readStream.options(maxFileAge="36500d", multiLine=table.multiline)
    if files_per_batch:
        reader.option("maxFilesPerTrigger", files_per_batch)
    if folders.is_file(spark, path):
        # File streams only accept directories and globs, so use a brace glob for this single file.
        stem, _, suffix = path.rpartition(".")
        return _READERS[detect_format(path)](
            reader, f"{stem}.{{{suffix}}}", table.raw_columns
        )
    return _READERS[detect_format(path)](reader, path, table.raw_columns)


def _read_csv(
    reader: _Reader, path: str, columns: Mapping[str, str] | None
) -> DataFrame:
    reader.options(**_CSV_DIALECT)
    if not columns:
        return reader.csv(path)
    raw_df = reader.schema(to_ddl(dict.fromkeys(columns, "string"))).csv(path)
    casts = {
        name: safe_cast(quote(name), "string", dtype) for name, dtype in columns.items()
    }
    return raw_df.select(*named_columns(**casts))


def _read_json(
    reader: _Reader, path: str, columns: Mapping[str, str] | None
) -> DataFrame:
    # Without an explicit encoding, Spark rereads the file for each array or number read as a string.
    reader.options(mode="FAILFAST", encoding="UTF-8")
    if not columns:
        return reader.json(path)
    staged_df = reader.schema(to_ddl(json_staging_types(columns))).json(path)
    casts = {
        name: cast_json_value(quote(name), dtype, non_finite=True)
        for name, dtype in columns.items()
    }
    return staged_df.select(*named_columns(**casts))


def _read_parquet(
    reader: _Reader, path: str, columns: Mapping[str, str] | None
) -> DataFrame:
    if not columns:
        return reader.parquet(path, mergeSchema=True)
    return reader.schema(to_ddl(columns)).parquet(path)


_READERS = {"csv": _read_csv, "json": _read_json, "parquet": _read_parquet}


def write_export(
    df: DataFrame,
    path: str,
    multiline: bool = True,
    rows_per_file: int = ROWS_PER_TEXT_FILE,
) -> None:
    """Overwrite the export at ``path`` with a directory readable by :func:`read_export`."""
    file_format = detect_format(path)
    folders.require_safe_overwrite(df.sparkSession, path)
    if file_format == "parquet":
        df.write.parquet(path, mode="overwrite")
    elif file_format == "csv":
        df.write.options(maxRecordsPerFile=rows_per_file, **_CSV_DIALECT).csv(
            path,
            mode="overwrite",
            quoteAll=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    elif not multiline:
        df.write.json(path, mode="overwrite", ignoreNullFields=False)
    else:
        lines_df = _json_array_lines(df, rows_per_file)
        lines_df.write.mode("overwrite").option(
            "maxRecordsPerFile", rows_per_file + 1
        ).text(path)


def _json_array_lines(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Serialize rows so that each chunk of ``rows_per_file + 1`` lines in a task is a JSON array.

    The first row of each file also emits the closing bracket, which a sort within the partition
    moves after the file's last row. This avoids shuffling rows or collecting them in memory.
    """
    indexed_df = df.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS record",
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) AS place",
    )
    lines_df = indexed_df.selectExpr(
        "place",
        f"""posexplode(IF(
            place % {rows_per_file} = 0, array('[' || record, ']'), array(',' || record)
        )) AS (closes, line)""",
    )
    sort_key = indexed_df["place"] + lines_df["closes"] * (rows_per_file - 0.5)
    return lines_df.sortWithinPartitions(sort_key).select("line")

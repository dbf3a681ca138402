"""Inventory and schema inference for landed files. Bad files are reported without failing a run."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from smeltery.functions.records import (
    split_csv_records,
    infer_json_type,
    untag_json_key,
    parse_json_objects,
    parse_tagged_json_fields,
)
from smeltery.functions.sql import literal, named_columns, is_in
from smeltery.operators.joins import lookup
from smeltery.rules import TableSpec
from smeltery.sources.exports import FORMATS
from smeltery.sources.workspace import materialize


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return each file's ``format`` (by extension), ``status`` and ``records`` count if readable.

    File content is text, so a file with a Parquet extension is reported as corrupt.
    """
    format_cases = " ".join(
        f"WHEN endswith(path, '.{name}') THEN '{name}'" for name in FORMATS
    )
    record_counts = files.selectExpr(
        "*", f"CASE {format_cases} END AS format"
    ).selectExpr(
        "path",
        "format",
        f"""bigint(CASE format
            WHEN 'csv' THEN array_size({split_csv_records("content")})
            WHEN 'json' THEN array_size({parse_json_objects("content")})
        END) AS records""",
    )
    status = "CASE WHEN format IS NULL THEN 'unsupported' WHEN records IS NULL THEN 'corrupt' END"
    return record_counts.selectExpr(
        "path", "format", f"coalesce({status}, 'read') AS status", "records"
    )


def infer_json_fields(files: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    """Return each JSON field's inferred type, non-null count and ``declared`` flag, per source.

    A source's files are in the directory named after its silver table. Inference uses all records
    rather than a sample, and merges types by aggregation, so it scales to any number of fields.
    """
    columns_by_source = {spec.silver_name: spec.columns for spec in specs}
    json_files = files.selectExpr(
        "regexp_extract(path, '^([^/]*)/') AS source", "*"
    ).filter(f"{is_in('source', columns_by_source)} AND endswith(path, '.json')")
    records = json_files.selectExpr(
        "source", f"explode({parse_tagged_json_fields('content')}) AS fields"
    )
    # Append a null sentinel entry to each record to count records in the same pass.
    entries = records.selectExpr("source", "inline(array_append(fields, NULL))")
    fields = (
        entries.groupBy("source", "key", *named_columns(kind=infer_json_type("value")))
        .count()
        .groupBy("source", *named_columns(field=untag_json_key("key")))
        .agg(
            *named_columns(
                entries="sum(count)",
                non_null="sum(IF(kind IS NULL, 0, count))",
                kinds="sort_array(collect_set(nullif(kind, 'empty')))",
            )
        )
    )
    fields = materialize(fields, "fields")
    totals = fields.filter("field IS NULL").selectExpr("source", "entries AS records")
    declared_cases = " ".join(
        f"WHEN {literal(source)} THEN {is_in('field', names)}"
        for source, names in columns_by_source.items()
    )
    return lookup(
        fields.filter("field IS NOT NULL"), totals, "source", "inner"
    ).selectExpr(
        "source",
        "field",
        """CASE
            WHEN size(kinds) = 1 THEN kinds[0]
            WHEN kinds = array('bigint', 'double') THEN 'double'
            ELSE 'string'
        END AS data_type""",
        "records",
        "non_null",
        f"CASE source {declared_cases} END AS declared",
    )

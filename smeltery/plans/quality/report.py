"""The missing-value report and its summaries.

The report has one row per source column, so its size depends only on the schemas.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from smeltery.company import SOURCES
from smeltery.functions.measures import DEFAULT_THRESHOLDS, FLAGS, Thresholds, percent
from smeltery.functions.missing import is_missing_or_empty
from smeltery.functions.parsing import parse_known_date
from smeltery.functions.sql import literal, named_columns, quote, array_of_structs
from smeltery.functions.text import ordinal_encode
from smeltery.operators.frames import (
    prepend_literal_columns,
    union_all,
    with_expressions,
)
from smeltery.operators.joins import broadcast_if_small, lookup
from smeltery.operators.profiling import (
    count_missing_values,
    flag_missing_rates,
    profile_missing_values,
)
from smeltery.session import run_concurrently
from smeltery.sources import folders
from smeltery.sources.exports import detect_format, read_export
from smeltery.sources.tables import RowCounts, StoredTable
from smeltery.sources.workspace import materialize

log = logging.getLogger(__name__)

_UNKNOWN_MONTH = "0000-01"
_COMPLETENESS_PCT_EXPR = "100 * (1 - try_divide(sum(null_count), sum(`count`)))"


def missing_value_report(
    sources: Mapping[str, DataFrame], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row with a quality flag per source column, scanning each source once."""
    return union_all(
        prepend_literal_columns(profile_missing_values(df, thresholds), datasource=name)
        for name, df in sources.items()
    )


def run_quality_job(
    paths: Sequence[str],
    target: StoredTable,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> RowCounts:
    """Profile the exports without applying their declared schemas and overwrite the stored report.

    A declared column that is absent from a known export is reported as 100% missing.
    """
    specs = {spec.export: spec for spec in SOURCES}
    export_paths = {path.rstrip("/").rpartition("/")[2]: path for path in paths}
    if not paths or len(export_paths) < len(paths):
        raise ValueError(
            "expected one or more exports, each with a file name of its own"
        )

    def read_source(name: str) -> DataFrame:
        folders.require_disjoint_paths(target.spark, export_paths[name], target.path)
        if name not in specs:
            return read_export(target.spark, export_paths[name])
        df = read_export(
            target.spark, export_paths[name], multiline=specs[name].multiline
        )
        actual_columns = {column.lower() for column in df.columns}
        missing_columns = [
            column
            for column in specs[name].columns
            if column.lower() not in actual_columns
        ]
        return with_expressions(df, **dict.fromkeys(missing_columns, "string(NULL)"))

    sources = dict(
        zip(
            export_paths,
            run_concurrently(target.spark, read_source, export_paths),
            strict=True,
        )
    )
    target.write(missing_value_report(sources, thresholds), ["flag"])
    report_rows = target.read().collect()
    log.info("columns per flag: %s", dict(Counter(row.flag for row in report_rows)))
    source_row_counts = {row.datasource: row["count"] for row in report_rows}
    return RowCounts(read=sum(source_row_counts.values()), written=len(report_rows))


def count_columns_by_flag(report: DataFrame) -> DataFrame:
    """Return the count and percentage of columns per flag, omitting flags with no columns."""
    flag_stats_expr = array_of_structs(
        {
            "flag": flag,
            "column_count": f"count_if(flag = {flag})",
            "share_pct": percent(f"count_if(flag = {flag})", "count(*)"),
        }
        for flag in map(literal, FLAGS)
    )
    return report.selectExpr(f"inline({flag_stats_expr})").filter("column_count > 0")


def compute_overall_completeness(report: DataFrame) -> DataFrame:
    """Return one row with overall cell completeness and the percentage of columns per flag."""
    flag_pct_exprs = {
        f"{flag.lower()}_pct": percent(f"count_if(flag = '{flag}')", "count(*)")
        for flag in FLAGS
    }
    return report.agg(
        *named_columns(
            column_count="count(*)",
            cells="sum(`count`)",
            missing_cells="sum(null_count)",
            completeness_pct=_COMPLETENESS_PCT_EXPR,
            complete_columns="count_if(null_count = 0)",
            **flag_pct_exprs,
        )
    )


def compute_source_completeness(report: DataFrame) -> DataFrame:
    """Return each source's complete column count, column counts by flag and cell completeness."""
    return report.groupBy("datasource").agg(
        *named_columns(
            row_count="max(`count`)",
            column_count="count(*)",
            complete_columns="count_if(null_count = 0)",
            **{
                f"{flag.lower()}_columns": f"count_if(flag = '{flag}')"
                for flag in FLAGS
            },
            missing_cells="sum(null_count)",
            completeness_pct=_COMPLETENESS_PCT_EXPR,
        )
    )


def rank_red_columns(report: DataFrame) -> DataFrame:
    """Rank the Red columns by descending missing-value rate, with the rank in ``priority``."""
    columns = ["datasource", "`column`", "null_count", "`count`", "null_percentage"]
    entry_expr = f"struct(-null_count / `count` AS urgency, {', '.join(columns)})"
    ranked = report.filter("flag = 'Red'").selectExpr(
        f"posexplode(sort_array(collect_list({entry_expr}))) AS (place, entry)"
    )
    return ranked.selectExpr(
        "place + 1 AS priority", *(f"entry.{name}" for name in columns)
    )


def compute_monthly_trend(
    raw_df: DataFrame, date_column: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag each column per month, setting ``alert`` if the flag is worse than the previous month's.

    Rows without a known date are grouped under '0000-01' and excluded from the comparison.
    """
    date_expr = parse_known_date(quote(date_column), dict(raw_df.dtypes)[date_column])
    with_month = with_expressions(
        raw_df, _month=f"coalesce(left(string({date_expr}), 7), '{_UNKNOWN_MONTH}')"
    )
    monthly_flags = flag_missing_rates(
        count_missing_values(with_month, ["_month"]), thresholds
    ).selectExpr(
        "_month AS month",
        "`column` AS column_name",
        "null_count",
        "`count` AS row_count",
        "flag",
        f"""lag(flag) OVER (
            PARTITION BY `column`, _month = '{_UNKNOWN_MONTH}' ORDER BY _month
        ) AS previous_flag""",
    )
    is_worse = (
        f"{ordinal_encode('flag', FLAGS)} > {ordinal_encode('previous_flag', FLAGS)}"
    )
    return with_expressions(
        monthly_flags, alert=f"previous_flag IS NOT NULL AND {is_worse}"
    )


def estimate_missing_from_sample(
    raw_df: DataFrame,
    export_path: str,
    fraction: float,
    seed: int,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Estimate each column's missing percentage and flag from a random sample of rows.

    ``raw_df`` must be read from ``export_path``. Rows are sampled by hashing the seed, the relative
    file path and the row's position in that file. The sample is therefore deterministic regardless
    of input splits, and duplicate rows are sampled independently.
    """
    export_name = literal(export_path.rstrip("/").rpartition("/")[2])
    relative_path_expr = f"substring_index(_metadata.file_path, {export_name}, -1)"
    presence_exprs = {
        name: f"IF({is_missing_or_empty(quote(name), dtype)}, NULL, true)"
        for name, dtype in raw_df.dtypes
    }
    hash_expr = f"xxhash64({seed:d}L, _file, _place)"
    if detect_format(export_path) == "parquet":
        indexed_df = raw_df.select(
            *named_columns(
                **presence_exprs, _file=relative_path_expr, _place="_metadata.row_index"
            )
        )
    else:
        indexed_df = _with_record_positions(
            raw_df, {**presence_exprs, "_file": relative_path_expr}
        )
        # Hash the position as an int when it fits: its data type affects which rows a seed selects.
        int_hash_expr = f"xxhash64({seed:d}L, _file, try_cast(_place AS int))"
        hash_expr = f"IF(_place < {1 << 31}, {int_hash_expr}, {hash_expr})"
    uniform_expr = f"shiftrightunsigned({hash_expr}, 11) / pow(2, 53)"
    sample_df = indexed_df.filter(
        f"{uniform_expr} < {literal(float(fraction))}"
    ).select(*map(quote, presence_exprs))
    missing_pct_expr = percent("null_count", "`count`")
    return count_missing_values(sample_df).selectExpr(
        "`column`",
        "`count` AS sample_rows",
        f"{missing_pct_expr} AS estimated_pct",
        f"{thresholds.flag(missing_pct_expr)} AS flag",
    )


def _with_record_positions(raw_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``columns`` from a text export and add ``_place``, a 1-based row number per ``_file``.

    Text files have no row index, but a Spark task assigns consecutive ids within each block. The
    per-file window processes only one count per block. Block boundaries depend on the scan, so the
    records are materialized once before two branches of the plan use them.
    """
    block_expr = "struct(_metadata.file_path, _metadata.file_block_start)"
    records = raw_df.select(
        *named_columns(
            **columns, _block=block_expr, _order="monotonically_increasing_id()"
        )
    )
    records = materialize(records, "blocks")
    block_offsets = (
        records.groupBy("_file", "_block")
        .agg(*named_columns(_size="count(*)", _last="max(_order)"))
        .selectExpr(
            "_block",
            "sum(_size) OVER (PARTITION BY _file ORDER BY _block) - _last AS _shift",
        )
    )
    block_offsets = broadcast_if_small(
        block_offsets, "80 + octet_length(_block.file_path)"
    )
    return with_expressions(
        lookup(records, block_offsets, "_block", "inner"), _place="_order + _shift"
    )

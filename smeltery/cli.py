"""Command-line interface for running individual jobs, a full refresh, or a named query."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from smeltery.catalog import QUERIES
from smeltery.company import (
    CHANGE_COLUMNS,
    LANDED_FILES,
    SOURCES,
    load_sources_with_rules,
)
from smeltery.functions.measures import DEFAULT_THRESHOLDS, Thresholds
from smeltery.lake import Extracts, Lake
from smeltery.operators.cleaning import cast_columns
from smeltery.plans.gold.mart import run_gold_job
from smeltery.plans.maintenance import changes, loads, partitions
from smeltery.plans.quality.report import run_quality_job
from smeltery.plans.refresh.jobs import land_sources, outcomes_to_df, refresh_lake
from smeltery.plans.silver.jobs import validate_export_columns, run_silver_job
from smeltery.rules import GRAINS, TableSpec
from smeltery.session import PARALLEL_SMALL_WRITES, session_defaults
from smeltery.sources.exports import read_export, read_source
from smeltery.sources.folders import require_disjoint_paths
from smeltery.sources.tables import StoredTable
from smeltery.sources.workspace import owning_workspace

_SPECS_BY_SILVER_NAME = {spec.silver_name: spec for spec in SOURCES}
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    int | None: int,
    float: float,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"smeltery {options.pop('command')}"
    ).getOrCreate()
    with session_defaults(spark, PARALLEL_SMALL_WRITES), owning_workspace(spark):
        return options.pop("handler")(spark, **options) or 0


def _run_refresh(
    spark: SparkSession,
    lake: str,
    extracts: str | None,
    validate: str | None,
    **options,
) -> int:
    """Rebuild a lake's silver tables, gold mart and data quality report."""
    specs = SOURCES if validate is None else load_sources_with_rules(validate)
    if extracts:
        land_sources(Extracts(spark, extracts), Lake(spark, lake))
    outcomes = refresh_lake(Lake(spark, lake), specs, **options)
    outcomes_to_df(spark, outcomes).show(truncate=100)
    return 0 if all(outcome.succeeded for outcome in outcomes) else 1


def _run_load(spark: SparkSession, lake: str) -> None:
    """Incrementally load newly landed files into the silver and gold layers."""
    data_lake = Lake(spark, lake)
    loads.load_new_files(data_lake, data_lake.raw(LANDED_FILES)).show()


def _run_silver(
    spark: SparkSession,
    rules: TableSpec,
    source: str,
    table: str,
    parent: list[tuple[str, str]],
    quarantine: str | None,
    **options,
) -> None:
    """Clean an export and write it to a silver table."""
    options["parents"] = {name: StoredTable(spark, path) for name, path in parent}
    options["quarantine"] = StoredTable(spark, quarantine) if quarantine else None
    run_silver_job(rules, source, StoredTable(spark, table), **options)


def _run_gold(
    spark: SparkSession,
    employees: str,
    departments: str,
    table: str,
    as_of: datetime | None,
) -> None:
    """Build the department mart from the silver employees and departments tables."""
    run_gold_job(
        *(StoredTable(spark, path) for path in (employees, departments, table)), as_of
    )


def _run_quality(
    spark: SparkSession, sources: list[str], table: str, yellow: float, red: float
) -> None:
    """Profile exports for missing values."""
    run_quality_job(sources, StoredTable(spark, table), Thresholds(yellow, red))


def _run_reload(
    spark: SparkSession, rules: TableSpec, source: str, table: str, **dates
) -> None:
    """Overwrite a date range in a silver table with data from an export."""
    require_disjoint_paths(spark, source, table)
    validate_export_columns(spark, source, rules)
    raw_df = read_source(spark, source, rules)
    partitions.overwrite_date_range(StoredTable(spark, table), rules, raw_df, **dates)


def _run_upsert(spark: SparkSession, rules: TableSpec, source: str, table: str) -> None:
    """Upsert changed records from an export into a silver table."""
    columns = {**CHANGE_COLUMNS, **rules.raw_columns} if rules.columns else None
    updates_df = cast_columns(
        read_export(spark, source, columns, rules.multiline), CHANGE_COLUMNS
    )
    changes.apply_updates(StoredTable(spark, table), rules, updates_df)


def _run_compact(
    spark: SparkSession, rules: TableSpec, table: str, copy: str, **options
) -> None:
    """Write a compacted copy of a silver table with fewer, larger files."""
    partitions.compact(
        StoredTable(spark, table), StoredTable(spark, copy), rules, **options
    )


def _run_expired(
    spark: SparkSession, rules: TableSpec, table: str, cutoff: date
) -> None:
    """List the partitions of a silver table that are dated before a cutoff."""
    for partition_dir in partitions.list_expired_partitions(
        StoredTable(spark, table), rules, cutoff
    ):
        print(partition_dir)


def _run_query(
    spark: SparkSession, name: str, output: str | None, show: int, **parameters
) -> None:
    """Run any report, job or stream by name."""
    result_df = QUERIES[name](spark, **parameters)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(show, truncate=40)


def _load_table_spec(name: str) -> TableSpec:
    if name in _SPECS_BY_SILVER_NAME:
        return _SPECS_BY_SILVER_NAME[name]
    if not Path(name).is_file():
        raise argparse.ArgumentTypeError(
            f"expected a rules file or one of {', '.join(_SPECS_BY_SILVER_NAME)}"
        )
    return TableSpec.from_config(json.loads(Path(name).read_text("utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    date_options = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    argument_specs = {
        "rules": {
            "type": _load_table_spec,
            "help": f"a JSON rules file, or one of {', '.join(_SPECS_BY_SILVER_NAME)}",
        },
        "source": {"help": "an export whose name ends in .csv, .json or .parquet"},
        "sources": {
            "nargs": "+",
            "help": "exports whose names end in .csv, .json or .parquet",
        },
        "table": {"help": "the folder of the stored table"},
        "copy": {"help": "the folder of the compacted table"},
        "lake": {"help": "the lake's folder"},
        "employees": {"help": "the silver employees table"},
        "departments": {"help": "the silver departments table"},
        "cutoff": {**date_options, "help": "the first day to keep"},
        "--extracts": {
            "help": "first land the Parquet extracts of this folder in bronze"
        },
        "--resume": {
            "action": "store_true",
            "help": "skip the jobs that succeeded last time",
        },
        "--validate": {
            "nargs": "?",
            "const": "",
            "metavar": "RULES",
            "help": "apply the company's optional rules, or those of this JSON file",
        },
        "--parent": {
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("NAME", "TABLE"),
            "help": "a stored table that the rules refer to",
        },
        "--quarantine": {"help": "the folder for rows that the optional rules reject"},
        "--grain": {
            "choices": GRAINS,
            "default": "day",
            "help": "the finest date partition",
        },
        "--as-of": {"type": datetime.fromisoformat, "help": "a fixed processing time"},
        "--first": {**date_options, "help": "the first day to load"},
        "--last": {**date_options, "help": "the last day to load"},
        "--target-file-bytes": {"type": int, "default": partitions.TARGET_FILE_BYTES},
        "--yellow": {
            "type": float,
            "default": DEFAULT_THRESHOLDS.yellow,
            "metavar": "PERCENT",
        },
        "--red": {
            "type": float,
            "default": DEFAULT_THRESHOLDS.red,
            "metavar": "PERCENT",
        },
    }

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **argument_specs[arg_name])
        return subparser

    add_command(
        "refresh",
        _run_refresh,
        "lake",
        "--extracts",
        "--validate",
        "--resume",
        "--grain",
        "--as-of",
    )
    add_command("load", _run_load, "lake")
    validation_args = ("--parent", "--quarantine")
    add_command(
        "silver",
        _run_silver,
        "rules",
        "source",
        "table",
        *validation_args,
        "--grain",
        "--as-of",
    )
    add_command("gold", _run_gold, "employees", "departments", "table", "--as-of")
    add_command("quality", _run_quality, "sources", "table", "--yellow", "--red")
    add_command("reload", _run_reload, "rules", "source", "table", "--first", "--last")
    add_command("upsert", _run_upsert, "rules", "source", "table")
    add_command(
        "compact",
        _run_compact,
        "rules",
        "table",
        "copy",
        "--grain",
        "--target-file-bytes",
    )
    add_command("expired", _run_expired, "rules", "table", "cutoff")
    query_parsers = add_command("query", _run_query).add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, query_fn in QUERIES.items():
        _add_parameters(query_parsers.add_parser(name, help=query_fn.__doc__), query_fn)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, query_fn: Callable) -> None:
    parser.description = query_fn.__doc__
    parser.add_argument("data_dir", help="a lake, or a folder of Parquet extracts")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    for name, parameter in list(inspect.signature(query_fn).parameters.items())[2:]:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_PARSERS.get(parameter.annotation, str),
            default=parameter.default,
            help="default: %(default)s",
        )

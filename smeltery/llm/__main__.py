"""Run one text query over a corpus folder: ``python -m smeltery.llm NAME FOLDER OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from smeltery.llm import queries
from smeltery.sources.workspace import owning_workspace

COMMANDS = (
    queries.url_verdicts,
    queries.document_languages,
    queries.document_quality,
    queries.document_toxicity,
    queries.personal_data_spans,
    queries.common_line_removal,
    queries.near_duplicate_components,
    queries.benchmark_overlap,
    queries.packed_pieces,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, write its result as Parquet and clean up scratch data."""
    parser = argparse.ArgumentParser(prog="python -m smeltery.llm")
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("folder", help="the corpus folder")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"smeltery {args.query.__name__}"
    ).getOrCreate()
    with owning_workspace(spark):
        args.query(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()

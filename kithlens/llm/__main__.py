"""CLI for the corpus operators: `python -m kithlens.llm <query> --data <folder> [--result <folder>]`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kithlens.llm import queries
from kithlens.session import build_session
from kithlens.sources.tables import save_table
from kithlens.storage.folders import raise_if_exists
from kithlens.storage.scratch import clear_scratch

QUERIES = (
    queries.source_mixture,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_components,
    queries.secret_findings,
    queries.token_counts,
    queries.packed_pieces,
    queries.training_shards,
    queries.nearest_vectors,
)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments for one of the `QUERIES`."""
    parser = argparse.ArgumentParser(
        prog="kithlens.llm", description="Prepare a corpus for language models."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder that holds each table as <name>.parquet",
        )
        subparser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )
        subparser.set_defaults(query=query)
    return parser.parse_args(argv)


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the query selected by `args`, and save or show its result."""
    if args.result:
        raise_if_exists(spark, args.result)
        save_table(args.query(spark, args.data), args.result)
    else:
        args.query(spark, args.data).show(truncate=40)


def main() -> None:
    """Run one query in its own Spark session, then remove its intermediate tables."""
    args = parse_args()
    with build_session(args.master) as spark:
        try:
            run_query(spark, args)
        finally:
            clear_scratch(spark)


if __name__ == "__main__":
    main()

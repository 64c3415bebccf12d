"""Command-line interface: `python -m kithlens <job> [options]`.

Each job's options are derived from its signature. Input tables are loaded from the `--data` directory.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from kithlens.catalog import JOBS
from kithlens.graph.network import FriendGraph
from kithlens.model import TABLES
from kithlens.plans.extracts import Network
from kithlens.session import build_session
from kithlens.sources.tables import load_table, save_table, table_path
from kithlens.storage.folders import raise_if_exists
from kithlens.storage.scratch import clear_scratch
from kithlens.streaming.live import LiveTable, read_parquet_stream

_DATA_INPUT_TYPES = (DataFrame, FriendGraph, Network)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `JOBS`."""
    parser = argparse.ArgumentParser(
        prog="kithlens", description="Analytics for a social network on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit names"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_options(subparser, job)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by `args`, and save or show its result."""
    job = JOBS[args.job]
    if args.result:
        raise_if_exists(spark, args.result)
    parameters = inspect.signature(job).parameters
    result = job(
        **{
            name: _resolve_argument(spark, job, parameter, args)
            for name, parameter in parameters.items()
        }
    )
    if isinstance(result, LiveTable):
        partitions = args.state_partitions
        result = (
            result.follow(args.every, partitions)
            if args.every
            else result.catch_up(partitions)
        )
    if not isinstance(result, DataFrame):
        return
    if args.result:
        save_table(result, args.result)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session, then clean up its intermediate tables."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kithlens").setLevel(logging.INFO)
    with build_session(args.master, dict(args.conf)) as spark:
        try:
            run_job(spark, args)
        except (
            FileExistsError,
            ValueError,
            AnalysisException,
            SparkRuntimeException,
        ) as error:
            # These errors indicate invalid options or input; the first line of the message gives the cause.
            raise SystemExit(f"kithlens {args.job}: {error}".splitlines()[0]) from error
        finally:
            clear_scratch(spark)


def _parse_setting(text: str) -> tuple[str, str]:
    key, sep, value = text.partition("=")
    if not sep:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _is_streaming_job(job: Callable) -> bool:
    return inspect.isclass(job) and issubclass(job, LiveTable)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job)
    if any(
        parameter.annotation in _DATA_INPUT_TYPES
        for parameter in signature.parameters.values()
    ):
        parser.add_argument(
            "--data",
            required=True,
            help="the folder that holds each table as <name>.parquet",
        )
    for name, parameter in signature.parameters.items():
        if parameter.annotation in (SparkSession, *_DATA_INPUT_TYPES):
            continue
        flag = "--" + name.replace("_", "-")
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        if arg_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            nargs = "+" if isinstance(parameter.default, tuple) else None
            parser.add_argument(
                flag,
                type=arg_type,
                nargs=nargs,
                default=parameter.default,
                help="default: %(default)s",
            )
    parser.set_defaults(result=None)
    if _is_streaming_job(job) or signature.return_annotation is DataFrame:
        parser.add_argument(
            "--result",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )
    if _is_streaming_job(job):
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most input files that one batch takes",
        )
        parser.add_argument(
            "--state-partitions",
            type=int,
            help="the tasks that hold state; fixed by the first run",
        )
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every '1 minute', say",
        )


def _resolve_argument(
    spark: SparkSession,
    job: Callable,
    parameter: inspect.Parameter,
    args: argparse.Namespace,
):
    name = parameter.name
    arg_type = parameter.annotation
    if arg_type is SparkSession:
        return spark
    if arg_type in (FriendGraph, Network):
        return arg_type.load(spark, args.data)
    if arg_type is not DataFrame:
        return getattr(args, name)
    if _is_streaming_job(job) and name != "profiles":
        return read_parquet_stream(
            spark, table_path(args.data, name), TABLES[name], args.files_per_batch
        )
    return load_table(spark, args.data, name)

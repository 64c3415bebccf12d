"""Jobs that read CSV inputs and write the standard reports as TSV directories.

Each input is a file or a directory of files, and the output directory must not already exist. The job
fails if a line is missing a field that the report uses, or has a malformed number in such a field.
Tabs in output values are replaced with spaces, and the original rows are saved as Parquet in the
report's `_replaced` directory. With `in_order`, the output is globally sorted by key when its part
files are read in filename order.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from kithlens.functions.fields import replace_separators
from kithlens.model import IDLE_MINUTES
from kithlens.operators.joins import union_all
from kithlens.operators.ordering import number_within
from kithlens.operators.states import Summarise
from kithlens.plans import reports
from kithlens.session import run_in_parallel, small_tasks
from kithlens.sources.delimited import (
    read_result_tsv,
    read_table_csv,
    write_every_row,
    write_result_tsv,
)
from kithlens.sources.tables import create_local_dataframe
from kithlens.storage.folders import (
    is_finished,
    raise_if_exists,
    archive_incomplete_output,
)
from kithlens.storage.scratch import materialize

logger = logging.getLogger(__name__)

MANIFEST_SCHEMA = "report string, line_count bigint"


@dataclass(frozen=True)
class ReportSpec:
    """A report's transformation, input columns per table, output columns and sort key."""

    compute: Callable[..., DataFrame]
    reads: Mapping[str, Sequence[str]]
    prints: list[str]
    key: str = "id"
    key_is_text: bool = False

    def order(self, schema: StructType) -> list[Column]:
        """Return sort expressions: the key (numeric, or bytewise as serialized), then the full output line."""

        def serialize_column(name: str) -> Column:
            # The sort re-evaluates this for every comparison, so skip delimiter replacement for numeric columns.
            text = F.coalesce(F.col(name).cast("string"), F.lit(""))
            return (
                replace_separators(text, "\t")
                if isinstance(schema[name].dataType, StringType)
                else text
            )

        sort_key = serialize_column(self.key) if self.key_is_text else F.col(self.key)
        # If the key is the first output column, only the remaining columns can break ties.
        tiebreakers = self.prints[1:] if self.prints[0] == self.key else self.prints
        return (
            [sort_key, F.concat_ws("\t", *map(serialize_column, tiebreakers))]
            if tiebreakers
            else [sort_key]
        )


REPORTS = {
    "profiles_by_nationality": ReportSpec(
        reports.profiles_by_nationality,
        reads={"profiles": ["name", "nationality", "hobby"]},
        prints=["name", "hobby"],
        key="name",
        key_is_text=True,
    ),
    "top_pages": ReportSpec(
        reports.top_pages,
        reads={"profiles": ["id", "name", "nationality"], "access_log": ["what_page"]},
        prints=["id", "name", "nationality"],
    ),
    "nationality_counts": ReportSpec(
        reports.nationality_counts,
        reads={"profiles": ["nationality"]},
        prints=["nationality", "user_count"],
        key="nationality",
        key_is_text=True,
    ),
    "friend_counts": ReportSpec(
        reports.friend_counts,
        reads={"profiles": ["id", "name"], "friendships": ["person_a", "person_b"]},
        prints=["name", "friend_count"],
        key_is_text=True,
    ),
    "access_summary": ReportSpec(
        reports.access_summary,
        reads={"profiles": ["id", "name"], "access_log": ["by_who", "what_page"]},
        prints=["name", "report"],
        key_is_text=True,
    ),
    "unvisited_friends": ReportSpec(
        reports.unvisited_friends,
        reads={
            "friendships": ["person_a", "person_b"],
            "access_log": ["by_who", "what_page"],
        },
        prints=["user_id", "friend_id"],
        key="user_id",
        key_is_text=True,
    ),
    "inactive_users": ReportSpec(
        reports.inactive_users,
        reads={"profiles": ["id", "name"], "access_log": ["by_who", "access_time"]},
        prints=["id", "name"],
    ),
    "popular_users": ReportSpec(
        reports.popular_users,
        reads={"friendships": ["person_a", "person_b"]},
        prints=["id"],
    ),
}


def run_report(
    spark: SparkSession,
    name: str,
    inputs: Mapping[str, str],
    output: str,
    in_order: bool = False,
    **options,
) -> DataFrame:
    """Write one report to the new directory `output` and return the result with all its columns.

    `inputs` maps table names to paths, and `options` are forwarded to the report function.
    """
    spec = REPORTS[name]
    raise_if_exists(spark, output)
    tables = {
        table: read_table_csv(spark, inputs[table], table, columns)
        for table, columns in spec.reads.items()
    }
    result = materialize(spec.compute(**tables, **options))
    _write(spec, result, output, in_order)
    return result


def write_profiles_by_nationality(
    spark: SparkSession,
    profiles: str,
    output: str,
    nationality: str = "American",
    in_order: bool = False,
) -> DataFrame:
    """Write the name and hobby of every user with the given nationality."""
    inputs = {"profiles": profiles}
    return run_report(
        spark,
        "profiles_by_nationality",
        inputs,
        output,
        in_order,
        nationality=nationality,
    )


def write_top_pages(
    spark: SparkSession,
    profiles: str,
    access_log: str,
    output: str,
    k: int = 10,
    in_order: bool = False,
) -> DataFrame:
    """Write the id, name and nationality of the owners of the `k` most visited pages."""
    return run_report(
        spark,
        "top_pages",
        {"profiles": profiles, "access_log": access_log},
        output,
        in_order,
        k=k,
    )


def write_nationality_counts(
    spark: SparkSession, profiles: str, output: str, in_order: bool = False
) -> DataFrame:
    """Write the user count for each nationality."""
    return run_report(
        spark, "nationality_counts", {"profiles": profiles}, output, in_order
    )


def write_friend_counts(
    spark: SparkSession,
    profiles: str,
    friendships: str,
    output: str,
    strategy: str = "auto",
    in_order: bool = False,
) -> DataFrame:
    """Write each user's name and friend count. The join `strategy` is auto, shuffle or broadcast."""
    inputs = {"profiles": profiles, "friendships": friendships}
    return run_report(
        spark, "friend_counts", inputs, output, in_order, strategy=strategy
    )


def write_access_summary(
    spark: SparkSession,
    profiles: str,
    access_log: str,
    output: str,
    in_order: bool = False,
) -> DataFrame:
    """Write each user's name, total visits and distinct pages visited."""
    return run_report(
        spark,
        "access_summary",
        {"profiles": profiles, "access_log": access_log},
        output,
        in_order,
    )


def write_unvisited_friends(
    spark: SparkSession,
    friendships: str,
    access_log: str,
    output: str,
    in_order: bool = False,
) -> DataFrame:
    """Write the (user_id, friend_id) pairs where the user never visited the friend's page."""
    inputs = {"friendships": friendships, "access_log": access_log}
    return run_report(spark, "unvisited_friends", inputs, output, in_order)


def write_inactive_users(
    spark: SparkSession,
    profiles: str,
    access_log: str,
    output: str,
    idle_minutes: int = IDLE_MINUTES,
    in_order: bool = False,
) -> DataFrame:
    """Write the id and name of users whose latest visit is more than `idle_minutes` old."""
    inputs = {"profiles": profiles, "access_log": access_log}
    return run_report(
        spark, "inactive_users", inputs, output, in_order, idle_minutes=idle_minutes
    )


def write_popular_users(
    spark: SparkSession, friendships: str, output: str, in_order: bool = False
) -> DataFrame:
    """Write the ids of users whose friend count is above the mean."""
    return run_report(
        spark, "popular_users", {"friendships": friendships}, output, in_order
    )


def run_all_reports(
    spark: SparkSession,
    profiles: str,
    friendships: str,
    access_log: str,
    output: str,
    in_order: bool = False,
) -> DataFrame:
    """Write each report to its own directory under `output`, followed by a manifest of line counts.

    Reports run concurrently. If one fails, its error is raised after the others finish. Rerunning
    on the same inputs skips reports marked as complete and writes the rest. Incomplete output is
    archived under a hidden name.
    """
    inputs = {
        "profiles": profiles,
        "friendships": friendships,
        "access_log": access_log,
    }
    pending = [name for name in REPORTS if not is_finished(spark, f"{output}/{name}")]

    def read_input(table: str) -> DataFrame:
        columns = sorted(
            {
                column
                for name in pending
                for column in REPORTS[name].reads.get(table, ())
            }
        )
        return materialize(read_table_csv(spark, inputs[table], table, columns))

    table_futures = run_in_parallel(
        spark, read_input, {table for name in pending for table in REPORTS[name].reads}
    )
    line_counts = write_reports(
        spark, lambda table: table_futures[table].result(), output, pending, in_order
    )
    for name in REPORTS.keys() - pending:
        logger.info("keeping the finished report %s", name)
        line_counts[name] = spark.read.text(f"{output}/{name}").count()

    manifest_path = f"{output}/manifest"
    if not is_finished(spark, manifest_path):
        archive_incomplete_output(spark, manifest_path)
        counts = create_local_dataframe(
            spark, [(name, line_counts[name]) for name in REPORTS], MANIFEST_SCHEMA
        )
        write_result_tsv(counts.coalesce(1), manifest_path)
    return read_result_tsv(spark, manifest_path, MANIFEST_SCHEMA)


def write_sorted_reports(
    spark: SparkSession, profiles: str, friendships: str, access_log: str, output: str
) -> DataFrame:
    """Write all reports sorted by key and return (report, line_no, line), numbered in file order."""
    with small_tasks(spark.read.text([friendships, access_log])):
        run_all_reports(spark, profiles, friendships, access_log, output, in_order=True)
        return _read_numbered_lines(spark, output)


def write_reports(
    spark: SparkSession,
    table: Callable[[str], DataFrame],
    output: str,
    names: Sequence[str] = tuple(REPORTS),
    in_order: bool = False,
    summarise: Summarise = call,
) -> dict[str, int]:
    """Write the named reports concurrently and return their line counts. `table` looks up materialized inputs."""
    friend_count_reports = {
        "friend_counts": lambda counts: reports.with_friend_counts(
            table("profiles"), counts
        ),
        "popular_users": reports.with_above_mean_friends,
    }
    count_futures = run_in_parallel(
        spark,
        lambda name: materialize(summarise(reports.friends_per_person, table(name))),
        ["friendships"] if friend_count_reports.keys() & names else [],
    )

    def write_report(name: str) -> int:
        spec = REPORTS[name]
        report_dir = f"{output}/{name}"
        if name in friend_count_reports:
            result = friend_count_reports[name](count_futures["friendships"].result())
        else:
            options = {"summarise": summarise} if "access_log" in spec.reads else {}
            result = spec.compute(
                **{source: table(source) for source in spec.reads}, **options
            )
        archive_incomplete_output(spark, report_dir)
        return _write(spec, result, report_dir, in_order)

    return {
        name: future.result()
        for name, future in run_in_parallel(spark, write_report, names).items()
    }


def read_report_lines(
    spark: SparkSession,
    output: str,
    *more: Column,
    names: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Read the named reports under `output` as (report, line), plus any file metadata columns in `more`."""
    return union_all(
        spark.read.text(f"{output}/{name}").select(
            F.lit(name).alias("report"), F.col("value").alias("line"), *more
        )
        for name in names
    )


def _read_numbered_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read and number the report lines. One task reads each file block in order, so only blocks need sorting."""
    metadata_cols = [F.col("_metadata.file_name"), F.col("_metadata.file_block_start")]
    block_keys = ["file_name", "file_block_start"]
    # Blocks and row ids are not deterministic across scans, so materialize the lines for both consumers.
    lines = materialize(
        read_report_lines(
            spark, output, *metadata_cols, F.monotonically_increasing_id().alias("row")
        )
    )
    blocks = lines.groupBy("report", *block_keys).agg(
        F.count("*").alias("lines"), F.max("row").alias("last_row")
    )
    block_ends = materialize(
        number_within(blocks, ["report"], block_keys, "last_line", size="lines")
    )
    line_no = F.col("last_line") - (F.col("last_row") - F.col("row"))
    return lines.join(block_ends, ["report", *block_keys]).select(
        "report", line_no.alias("line_no"), "line"
    )


def _write(spec: ReportSpec, result: DataFrame, folder: str, in_order: bool) -> int:
    output_df = result.orderBy(*spec.order(result.schema)) if in_order else result
    return write_every_row(output_df.select(spec.prints), folder, "\t")

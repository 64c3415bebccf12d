"""Load all three feeds atomically and publish the tables together with their reports.

A store holds numbered releases. Each contains the rows its load inserted or updated, all eight reports
in `reports`, and the changed report lines in `changes`; the first also contains the base tables. A
single marker commits the release, so an interruption leaves tables and reports either all old or all
new. Invalid lines are written to `<store>/quarantine`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.functions.fields import join_sanitized_fields
from kithlens.loads.friendships import new_friendships
from kithlens.loads.profiles import latest_profiles, newer_profiles
from kithlens.loads.visits import new_visits
from kithlens.operators.aggregates import sum_by
from kithlens.operators.id_sets import split_duplicate_candidates
from kithlens.operators.joins import union_all
from kithlens.operators.states import SharedSummaries, tag_with_states
from kithlens.plans.extracts import Network
from kithlens.plans.report_jobs import REPORTS, read_report_lines, write_reports
from kithlens.session import run_in_parallel, small_tasks
from kithlens.sources.incoming import validate_and_quarantine
from kithlens.sources.tables import create_local_dataframe
from kithlens.storage.scratch import materialize, new_scratch_path
from kithlens.storage.versions import VersionStore

CHANGES_SCHEMA = "report string, line string, count_before bigint, count_after bigint"

STATES = BEFORE, AFTER = "in_before", "in_after"

# The only report that grows with the number of friendships. Each line derives from the summary of one friend pair.
PAIR_REPORT = "unvisited_friends"


def load_and_report_changes(
    network: Network,
    profile_lines: DataFrame,
    friendship_lines: DataFrame,
    access_lines: DataFrame,
    store: str,
) -> DataFrame:
    """Load the feeds into a new release and return the report lines whose occurrence count changed.

    Profiles take their latest line, only new friend pairs are inserted, and visits are deduplicated.
    If the feeds add nothing to an existing release, nothing is published and the result is empty.
    """
    spark = profile_lines.sparkSession
    releases = VersionStore(spark, f"{store}/releases")
    quarantine_path = f"{store}/quarantine"
    if previous_dirs := releases.folders():
        stored, before_reports_dir = (
            _stored(spark, previous_dirs),
            f"{previous_dirs[-1]}/reports",
        )
    else:
        stored = network._replace(
            profiles=network.profiles.withColumn("line_id", F.lit(None).cast("bigint"))
        )
        before_reports_dir = new_scratch_path(spark, "reports")

    with small_tasks(union_all([stored.friendships, stored.access_log])):
        incoming = Network(
            validate_and_quarantine(profile_lines, "profile_lines", quarantine_path),
            validate_and_quarantine(
                friendship_lines, "friendship_lines", quarantine_path
            ),
            validate_and_quarantine(access_lines, "access_lines", quarantine_path),
        )
        delta_funcs = {
            "profiles": newer_profiles,
            "friendships": new_friendships,
            "access_log": new_visits,
        }
        deltas = _run_per_table(
            spark,
            lambda name: delta_funcs[name](
                getattr(stored, name), getattr(incoming, name)
            ),
        )
        if previous_dirs and all(df.isEmpty() for df in deltas):
            return create_local_dataframe(spark, [], CHANGES_SCHEMA)

        with releases.committing() as release_dir:
            if previous_dirs:
                write_reports(
                    spark,
                    _write_tables(spark, deltas, previous_dirs, release_dir)
                    ._asdict()
                    .get,
                    f"{release_dir}/reports",
                )
                report_lines = [
                    read_report_lines(spark, path)
                    for path in (before_reports_dir, f"{release_dir}/reports")
                ]
            else:
                report_lines = _write_first_release(
                    spark, stored, deltas, before_reports_dir, release_dir
                )
            _diff_report_lines(*report_lines).write.parquet(f"{release_dir}/changes")
    return spark.read.schema(CHANGES_SCHEMA).parquet(f"{release_dir}/changes")


def latest_release(spark: SparkSession, store: str) -> tuple[Network, str]:
    """Return the tables as of the store's latest release, and that release's reports directory."""
    release_dirs = VersionStore(spark, f"{store}/releases").folders()
    tables = _stored(spark, release_dirs)
    return (
        tables._replace(profiles=latest_profiles(tables.profiles).drop("line_id")),
        f"{release_dirs[-1]}/reports",
    )


def _write_first_release(
    spark: SparkSession,
    base: Network,
    deltas: Network,
    before_reports_dir: str,
    release_dir: str,
) -> list[DataFrame]:
    """Write the loaded tables and their reports to `release_dir`, and return the before and after lines to diff.

    Most friendships and visits are in both states, so both sets of reports share their summaries. A friend
    pair with an unchanged summary produces identical `PAIR_REPORT` lines, so it is left out of the diff.
    The other reports on the `base` tables are written to `before_reports_dir`.
    """
    jobs = {
        "stored": lambda: split_duplicate_candidates(base.access_log, "access_id"),
        "friendships": lambda: materialize(deltas.friendships),
    }
    futures = run_in_parallel(spark, lambda name: jobs[name](), jobs)
    (unique_visits, duplicate_candidates), friendships = (
        future.result() for future in futures.values()
    )
    visits = materialize(
        union_all([duplicate_candidates.distinct(), deltas.access_log])
    )
    tagged_tables = {
        "friendships": union_all(
            [
                tag_with_states(base.friendships, *STATES),
                tag_with_states(friendships, AFTER),
            ]
        ),
        "access_log": union_all(
            [
                tag_with_states(unique_visits, *STATES),
                tag_with_states(duplicate_candidates, BEFORE),
                tag_with_states(visits, AFTER),
            ]
        ),
    }
    after_tables = {
        name: df.filter(AFTER).drop(*STATES) for name, df in tagged_tables.items()
    }
    tables = _write_tables(
        spark,
        Network(union_all([base.profiles, deltas.profiles]), **after_tables),
        [],
        release_dir,
    )
    summaries = SharedSummaries(STATES)
    report_args = {
        BEFORE: (base.profiles, before_reports_dir),
        AFTER: (tables.profiles, f"{release_dir}/reports"),
    }
    pair_report = REPORTS[PAIR_REPORT]
    other_reports = [name for name in REPORTS if name != PAIR_REPORT]

    def run_reports(state: str) -> DataFrame:
        profiles, output_dir = report_args[state]
        report_names = list(REPORTS) if state == AFTER else other_reports
        write_reports(
            spark,
            {"profiles": profiles, **tagged_tables}.get,
            output_dir,
            report_names,
            summarise=summaries.of(state),
        )
        pairs = pair_report.compute(
            **tagged_tables, summarise=summaries.of(state, only_changed=True)
        )
        pair_lines = pairs.select(
            F.lit(PAIR_REPORT).alias("report"),
            join_sanitized_fields(pair_report.prints, "\t").alias("line"),
        )
        return union_all(
            [read_report_lines(spark, output_dir, names=other_reports), pair_lines]
        )

    return [
        future.result()
        for future in run_in_parallel(spark, run_reports, STATES).values()
    ]


def _write_tables(
    spark: SparkSession, deltas: Network, previous_dirs: list[str], release_dir: str
) -> Network:
    """Write a release's new rows to `release_dir` and return the full tables, including previous releases."""

    def write_table(name: str) -> DataFrame:
        getattr(deltas, name).write.parquet(f"{release_dir}/{name}")
        table = _read_table(spark, [*previous_dirs, release_dir], name)
        return materialize(latest_profiles(table)) if name == "profiles" else table

    return _run_per_table(spark, write_table)


def _run_per_table(spark: SparkSession, job: Callable[[str], DataFrame]) -> Network:
    return Network(
        *[
            future.result()
            for future in run_in_parallel(spark, job, Network._fields).values()
        ]
    )


def _stored(spark: SparkSession, release_dirs: list[str]) -> Network:
    return Network(
        *[_read_table(spark, release_dirs, name) for name in Network._fields]
    )


def _read_table(spark: SparkSession, release_dirs: list[str], name: str) -> DataFrame:
    return spark.read.parquet(
        *[f"{release_dir}/{name}" for release_dir in release_dirs]
    )


def _diff_report_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    snapshots = {"count_before": before, "count_after": after}
    lines = union_all(df.withColumn(name, F.lit(1)) for name, df in snapshots.items())
    # Report names are longer than most lines, so encode them as integers to reduce shuffle size.
    report_names = F.lit(list(REPORTS))
    report_col = F.col("report")
    counts = sum_by(
        lines.withColumn(
            "report", F.array_position(report_names, report_col).cast("int")
        ),
        ["report", "line"],
    )
    return counts.filter("count_before <> count_after").withColumn(
        "report", F.element_at(report_names, report_col)
    )

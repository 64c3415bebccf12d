"""Load visit lines into a store, which the initial load seeds from the base table.

Visits are keyed by `access_id`: stored visits are never overwritten, and only the first incoming line
per id is kept. Invalid lines are written to `<store>/quarantine`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.model import ACCESS_LOG, MINUTES_PER_MONTH
from kithlens.operators.aggregates import count_by, first_per_key, sum_by
from kithlens.operators.edges import distinct_pairs
from kithlens.operators.filters import drop_nulls
from kithlens.operators.id_sets import split_duplicate_candidates
from kithlens.operators.joins import left_join_default, filter_new_records, union_all
from kithlens.sources.incoming import validate_and_quarantine
from kithlens.sources.tables import append_files
from kithlens.storage.folders import exists, publishing
from kithlens.storage.scratch import materialize
from kithlens.storage.versions import VersionStore


def append_access_log(
    access_log: DataFrame, access_lines: DataFrame, store: str
) -> DataFrame:
    """Append new visits to `<store>/visits`, partitioned by 30-day period, and return the table.

    The load is append-only and touches only partitions with new visits. It is idempotent: it writes
    only visits missing from the table, so a retry after any interruption completes without duplicates.
    """
    spark = access_log.sparkSession
    path = f"{store}/visits"
    reader = spark.read.schema(f"{ACCESS_LOG.toDDL()}, added boolean, period bigint")
    if not exists(spark, path):
        unique_visits, duplicate_candidates = split_duplicate_candidates(
            access_log, "access_id"
        )
        with publishing(spark, path) as staging_path:
            _append_by_period(
                unique_visits.union(duplicate_candidates.distinct()),
                staging_path,
                added=False,
            )
    incoming = validate_and_quarantine(
        access_lines, "access_lines", f"{store}/quarantine"
    )
    _append_by_period(new_visits(reader.parquet(path), incoming), path, added=True)
    return reader.parquet(path).select(*ACCESS_LOG.names, "period", "added")


def _append_by_period(visits: DataFrame, path: str, added: bool) -> None:
    df = visits.withColumns(
        {"added": F.lit(added), "period": floor_div("access_time", MINUTES_PER_MONTH)}
    )
    # Rebalance so that small partitions get one file each and large ones are split across tasks.
    append_files(df.hint("rebalance", "period"), path, ["period"])


def new_visits(stored_ids: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the first incoming record for each `access_id` that is not in `stored_ids`."""
    deduplicated = first_per_key(incoming.drop("file_name"), ["access_id"], "line_id")
    return filter_new_records(deduplicated, stored_ids, "access_id").select(
        ACCESS_LOG.names
    )


def refresh_access_summary(
    profiles: DataFrame, access_log: DataFrame, access_lines: DataFrame, store: str
) -> DataFrame:
    """Incrementally update each user's visit and distinct page counts, and return them per profile.

    Each version of `<store>/summary` holds its new visit ids, its new (visitor, page) pairs and the
    resulting increments to the totals. These are committed atomically, and only the initial load
    reads `access_log`. `new_accesses` counts the visits loaded from incoming lines.
    """
    spark = profiles.sparkSession
    versions = VersionStore(spark, f"{store}/summary")

    def read_committed(dataset: str) -> DataFrame:
        return spark.read.parquet(
            *[f"{version_dir}/{dataset}" for version_dir in versions.folders()]
        )

    if not versions.committed():
        _commit_summary(
            versions, access_log, _visited_pairs(access_log), from_lines=False
        )
    incoming = validate_and_quarantine(
        access_lines, "access_lines", f"{store}/quarantine"
    )
    visits = materialize(new_visits(read_committed("ids"), incoming))
    if not visits.isEmpty():
        new_pairs = filter_new_records(
            _visited_pairs(visits), read_committed("pairs"), ["by_who", "what_page"]
        )
        _commit_summary(versions, visits, new_pairs, from_lines=True)
    defaults = dict.fromkeys(["total_accesses", "distinct_pages", "new_accesses"], 0)
    totals = sum_by(
        read_committed("totals").select(F.col("by_who").alias("id"), *defaults), ["id"]
    )
    return left_join_default(profiles.select("id"), totals, "id", defaults)


def _visited_pairs(visits: DataFrame) -> DataFrame:
    return distinct_pairs(
        drop_nulls(visits, "by_who", "what_page"), "by_who", "what_page"
    )


def _commit_summary(
    versions: VersionStore, visits: DataFrame, new_pairs: DataFrame, from_lines: bool
) -> None:
    with versions.committing() as version_dir:
        visits.select("access_id").distinct().write.parquet(f"{version_dir}/ids")
        new_pairs.write.parquet(f"{version_dir}/pairs")
        page_counts = count_by(
            versions.spark.read.parquet(f"{version_dir}/pairs"),
            ["by_who"],
            "distinct_pages",
        )
        access_counts = count_by(visits, ["by_who"], "total_accesses")
        access_counts = access_counts.withColumn(
            "new_accesses", F.col("total_accesses") * int(from_lines)
        )
        sum_by(union_all([access_counts, page_counts]), ["by_who"]).write.parquet(
            f"{version_dir}/totals"
        )

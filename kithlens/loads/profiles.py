"""Load profile lines, each of which is a full new version of a profile.

A store is a directory owned by a single job. The initial load seeds it from the base table; later
loads append only changes, so a store grows with the input rather than with the number of loads.
Invalid lines are written to `<store>/quarantine`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlens.model import PROFILES
from kithlens.operators.aggregates import count_by
from kithlens.operators.joins import union_all
from kithlens.operators.ordering import range_partition, with_lag
from kithlens.sources.incoming import validate_and_quarantine
from kithlens.sources.tables import append_missing
from kithlens.storage.scratch import materialize
from kithlens.storage.versions import AppendTable

VALUE_COLUMNS = PROFILES.names[1:]
_VALUES_SCHEMA = "name string, nationality string, country_code int, hobby string"


def upsert_profiles(
    profiles: DataFrame, profile_lines: DataFrame, store: str
) -> DataFrame:
    """Upsert lines into `<store>/profiles` and return the table with this load's outcome for each row.

    The line with the highest `line_id` overwrites all values, even with nulls. That id is stored, so a
    late-arriving older line has no effect. `outcome` is "inserted", "updated" or "unchanged".
    """
    table = AppendTable(
        profiles.sparkSession,
        f"{store}/profiles",
        f"id bigint, {_VALUES_SCHEMA}, line_id bigint",
    )
    base = profiles.withColumn("line_id", F.lit(None).cast("bigint"))
    stored = table.read() if table.exists() else base
    updates = materialize(
        newer_profiles(
            stored,
            validate_and_quarantine(
                profile_lines, "profile_lines", f"{store}/quarantine"
            ),
        )
    )
    if not table.exists():
        table.append(base.unionByName(updates))
    else:
        stored = latest_profiles(stored)
        if not updates.isEmpty():
            table.append(updates)
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
        .alias("outcome")
    )
    join_sides = [
        df.select("id", F.struct(*VALUE_COLUMNS).alias(name))
        for name, df in (("old", stored), ("new", updates))
    ]
    merged = (
        join_sides[0]
        .join(join_sides[1], "id", "full")
        .withColumn("final", F.coalesce(new, old))
    )
    return merged.select("id", "final.*", outcome)


def latest_profiles(versions: DataFrame) -> DataFrame:
    """Return the row with the highest `line_id` per profile. Base rows have a null `line_id` and rank lowest."""
    return (
        versions.groupBy("id")
        .agg(F.max(F.struct("line_id", *VALUE_COLUMNS)).alias("latest"))
        .select("id", "latest.*")
    )


def newer_profiles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest incoming record per profile, unless `stored` has the same or a higher `line_id`."""
    high_watermarks = (
        stored.filter(F.col("line_id").isNotNull())
        .groupBy("id")
        .agg(F.max("line_id").alias("known"))
    )
    latest = latest_profiles(incoming).join(high_watermarks, "id", "left")
    return latest.filter("known IS NULL OR line_id > known").select(
        *PROFILES.names, "line_id"
    )


def load_profile_history(
    profiles: DataFrame, profile_lines: DataFrame, store: str
) -> DataFrame:
    """Append lines to the change log `<store>/changes`, then refresh and return `<store>/history`.

    Each load appends rebuilt histories for the profiles with new lines. The `lines` column records how
    many lines a history was built from; a profile's current history is the one with the highest count.
    """
    schema = f"id bigint, version bigint, {_VALUES_SCHEMA}, from_line bigint, to_line bigint, lines bigint"
    table = AppendTable(profiles.sparkSession, f"{store}/history", schema)
    valid_df = validate_and_quarantine(
        profile_lines, "profile_lines", f"{store}/quarantine"
    )
    changes = append_missing(valid_df, f"{store}/changes", ["line_id"])
    outdated = materialize(
        count_by(changes, ["id"], "lines").join(
            table.read(), ["id", "lines"], "left_anti"
        )
    )
    if table.exists():
        profiles, changes = (
            df.join(outdated, "id", "left_semi") for df in (profiles, changes)
        )
    if not (table.exists() and outdated.isEmpty()):
        table.append(
            profile_history(profiles, changes)
            .join(outdated, "id", "left")
            .fillna(0, ["lines"])
        )
    history = table.read()
    if len(table.versions.committed()) > 1:
        history = history.join(
            history.groupBy("id").agg(F.max("lines").alias("lines")),
            ["id", "lines"],
            "left_semi",
        )
    return history.drop("lines")


def profile_history(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each profile's SCD Type 2 history: the base row, then each record that differs from the previous one.

    An id may have any number of changes, so the windows run within range partitions of the sorted
    records. State crosses partition boundaries through one summary row per id and partition.
    """
    records = union_all([profiles, changes]).select(
        "id", "line_id", F.struct(*VALUE_COLUMNS).alias("profile")
    )
    records = range_partition(records, ["id", F.asc_nulls_first("line_id")])
    partition_keys = ["id", "slice"]
    local_window = Window.partitionBy(partition_keys).orderBy("slice_row")
    cross_partition_window = Window.partitionBy("id").orderBy("slice")

    versions = with_lag(records, "id", "profile", "before").filter(
        ~F.col("profile").eqNullSafe(F.col("before"))
    )
    partition_stats = versions.groupBy(partition_keys).agg(
        F.count("*").alias("versions"), F.min("line_id").alias("first_line")
    )
    boundaries = partition_stats.select(
        *partition_keys,
        (F.sum("versions").over(cross_partition_window) - F.col("versions")).alias(
            "earlier_versions"
        ),
        F.lead("first_line").over(cross_partition_window).alias("next_line"),
    )
    return versions.join(boundaries, partition_keys).select(
        "id",
        (F.col("earlier_versions") + F.row_number().over(local_window)).alias(
            "version"
        ),
        "profile.*",
        F.col("line_id").alias("from_line"),
        F.coalesce(F.lead("line_id").over(local_window), "next_line").alias("to_line"),
    )

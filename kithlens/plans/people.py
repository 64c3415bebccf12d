"""User reports that combine or extend the standard reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.model import IDLE_MINUTES
from kithlens.operators.aggregates import count_by, count_distinct_by, min_per_key
from kithlens.operators.edges import mirror_edges
from kithlens.operators.filters import above_mean, drop_nulls
from kithlens.operators.joins import (
    broadcast_lookup,
    left_join_default,
    multi_left_join,
    union_all,
)
from kithlens.operators.ordering import with_row_number, order_by_key, top_k_per_group
from kithlens.plans.reports import accesses_per_visitor, friends_per_person
from kithlens.sources.delimited import WriteStats, read_result_tsv, write_result_tsv
from kithlens.storage.scratch import materialize

SAVED_COUNTS = ("total_accesses", "distinct_pages", "friend_count")


def user_overview(
    profiles: DataFrame,
    friendships: DataFrame,
    access_log: DataFrame,
    idle_minutes: int = IDLE_MINUTES,
) -> DataFrame:
    """Return one row per profile with its metrics from the friend, visit, inactivity and popularity reports."""
    metrics = materialize(_compute_person_metrics(friendships, access_log))
    defaults = {
        name: 0 for name in metrics.columns if name not in ("id", "last_access")
    }
    is_popular = above_mean(metrics.filter(F.col("friend_count") > 0), "friend_count")
    return left_join_default(
        profiles.select("id"), metrics, "id", defaults
    ).withColumns(
        {
            "is_inactive": F.coalesce(
                F.col("last_access") > idle_minutes, F.lit(False)
            ),
            "is_popular": F.coalesce(is_popular, F.lit(False)),
        }
    )


def _compute_person_metrics(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Compute per-person metrics in one scan of each table, aggregating by directed pair and then by endpoint."""
    friends = mirror_edges(friendships, "person_a", "person_b").toDF(
        "by_who", "what_page"
    )
    visits = access_log.select(
        "by_who", "what_page", "access_time", F.lit(True).alias("visit")
    )
    pair_stats = (
        union_all([friends.withColumn("visit", F.lit(False)), visits])
        .groupBy("by_who", "what_page")
        .agg(
            F.count_if(~F.col("visit")).alias("friendships"),
            F.count_if("visit").alias("visits"),
            F.min("access_time").alias("latest"),
        )
    )
    endpoints = pair_stats.select(
        "*", F.posexplode(F.array("by_who", "what_page")).alias("end", "id")
    )
    is_outgoing = F.col("end") == 0
    is_outgoing_to_page = is_outgoing & F.col("what_page").isNotNull()
    return (
        drop_nulls(endpoints, "id")
        .groupBy("id")
        .agg(
            F.sum(F.when(is_outgoing, F.col("friendships"))).alias("friend_count"),
            F.sum(F.when(is_outgoing, F.col("visits"))).alias("total_accesses"),
            F.count_if(is_outgoing_to_page & (F.col("visits") > 0)).alias(
                "distinct_pages"
            ),
            F.min(F.when(is_outgoing, F.col("latest"))).alias("last_access"),
            F.sum(F.when(~is_outgoing, F.col("visits"))).alias("visits_received"),
            F.count_if(is_outgoing_to_page & (F.col("visits") == 0)).alias(
                "unvisited_friends"
            ),
        )
    )


def outdated_pages(
    profiles: DataFrame, access_log: DataFrame, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Return users who made no recent visits (or none at all), with their page's recent visitor count."""
    last_access = min_per_key(
        access_log.withColumnRenamed("by_who", "id"),
        ["id"],
        "access_time",
        "last_access",
    )
    recent_visits = access_log.filter(
        F.col("access_time") <= idle_minutes
    ).withColumnRenamed("what_page", "id")
    visitor_counts = count_distinct_by(
        recent_visits, ["id"], "by_who", "recent_visitors"
    )
    users = multi_left_join(
        profiles.select("id", "name"),
        [last_access, visitor_counts],
        "id",
        {"recent_visitors": 0},
    )
    return users.filter(
        F.col("last_access").isNull() | (F.col("last_access") > idle_minutes)
    )


def save_counts(friendships: DataFrame, access_log: DataFrame, folder: str) -> None:
    """Write each metric in `SAVED_COUNTS` to its own subdirectory of `folder`, as TSV rows of id and count."""
    visits = materialize(accesses_per_visitor(access_log))
    for name, counts in zip(
        SAVED_COUNTS, (visits, visits, friends_per_person(friendships)), strict=True
    ):
        write_result_tsv(counts.select("id", name), f"{folder}/{name}")


def join_saved_counts(profiles: DataFrame, folder: str) -> DataFrame:
    """Left join the profiles with the `save_counts` output in `folder`, defaulting missing counts to 0."""
    count_dfs = [
        read_result_tsv(
            profiles.sparkSession,
            f"{folder}/{name}",
            f"id bigint not null, {name} bigint not null",
        )
        for name in SAVED_COUNTS
    ]
    return multi_left_join(
        profiles.select("id", "name"), count_dfs, "id", dict.fromkeys(SAVED_COUNTS, 0)
    )


def directory_positions(profiles: DataFrame) -> DataFrame:
    """Return each user's row number when sorted by id numerically, by id lexicographically, and by name."""
    users = with_row_number(profiles.select("id", "name"), ["id"], "number_position")
    users = with_row_number(users, [F.col("id").cast("string")], "text_position")
    return with_row_number(users, ["name", "id"], "name_position")


def write_directory(
    profiles: DataFrame, output: str, rejects: str | None = None
) -> WriteStats:
    """Write ids and names as TSV, sorted lexicographically by id across part files in filename order."""
    return write_result_tsv(
        order_by_key(profiles.select("id", "name"), "id", as_text=True), output, rejects
    )


def hobby_type_lookup(profiles: DataFrame, hobby_list: DataFrame) -> DataFrame:
    """Look up the alphabetically first type and type count of each profile's hobby. Unlisted hobbies get "Unknown"."""
    hobby_types = hobby_list.groupBy(F.col("hobby_name").alias("hobby")).agg(
        F.min("hobby_type").alias("hobby_type"),
        F.count_distinct("hobby_type").alias("type_count"),
    )
    enriched = broadcast_lookup(
        profiles, hobby_types, "hobby", {"hobby_type": "Unknown", "type_count": 0}
    )
    return enriched.select("id", "hobby", "hobby_type", "type_count")


def top_hobbies_per_nationality(profiles: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most common hobbies per nationality, with their share of its users with a non-null hobby."""
    valid_profiles = drop_nulls(profiles, "nationality", "hobby")
    counts = count_by(valid_profiles, ["nationality", "hobby"], "user_count")
    totals = counts.groupBy("nationality").agg(F.sum("user_count").alias("users"))
    top_hobbies = top_k_per_group(
        counts, ["nationality"], [F.desc("user_count"), "hobby"], k
    )
    share = (F.col("user_count") / F.col("users")).alias("user_share")
    return top_hobbies.join(totals, "nationality").select(
        "nationality", "place", "hobby", "user_count", share
    )

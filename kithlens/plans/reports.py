"""The eight standard reports as DataFrame transformations.

Inputs are not cleaned: strings are compared exactly and duplicate rows are counted. Each report
aggregates the access log or friendships to one row per user before joining, which avoids join skew.
With `summarise`, reports on several states of the tables share that aggregation; see `SharedSummaries`.
"""

from collections.abc import Sequence
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.functions.fields import access_report_text
from kithlens.model import IDLE_MINUTES
from kithlens.operators.aggregates import count_by, global_mean
from kithlens.operators.edges import degree
from kithlens.operators.filters import (
    filter_above_mean,
    filter_equals,
    having_above,
    project,
    drop_nulls,
)
from kithlens.operators.joins import (
    anti_join,
    broadcast_lookup,
    left_join_default,
    semi_join,
    union_all,
)
from kithlens.operators.ordering import top_k
from kithlens.operators.states import (
    Summarise,
    aggregate_states,
    aggregate_flags_by_key,
)
from kithlens.storage.scratch import materialize

JOIN_STRATEGIES = ("auto", "shuffle", "broadcast")


def visits_per_page(access_log: DataFrame, states: Sequence[str] = ()) -> DataFrame:
    """Return (what_page, visits) for each page in the log."""
    return count_by(
        drop_nulls(access_log, "what_page"), ["what_page"], "visits", states
    )


def friends_per_person(friendships: DataFrame, states: Sequence[str] = ()) -> DataFrame:
    """Return (id, friend_count) for each id in `friendships`, counting rows rather than distinct friends."""
    return degree(friendships, "person_a", "person_b", "friend_count", states)


def accesses_per_visitor(
    access_log: DataFrame, states: Sequence[str] = ()
) -> DataFrame:
    """Return (id, total_accesses, distinct_pages) for each non-null visitor in the log."""

    def build_aggregates(state: Column) -> list[Column]:
        page = F.when(state.isNotNull(), F.col("what_page"))
        return [
            F.sum(state["visits"]).alias("total_accesses"),
            F.count(page).alias("distinct_pages"),
        ]

    visits = drop_nulls(access_log, "by_who").select(
        F.col("by_who").alias("id"), "what_page", *states
    )
    if states:
        # Aggregate in two steps: a distinct count per state would shuffle one copy of every row per state.
        return aggregate_states(
            count_by(visits, ["id", "what_page"], "visits", states),
            ["id"],
            build_aggregates,
            states,
        )
    by_visitor = visits.groupBy("id")
    return by_visitor.agg(
        F.count("*").alias("total_accesses"),
        F.count_distinct("what_page").alias("distinct_pages"),
    )


def visit_times(access_log: DataFrame, states: Sequence[str] = ()) -> DataFrame:
    """Return (id, access_time) for every visit or, with `states`, for each visitor's latest visit per state."""

    def latest_visit_aggregates(state: Column) -> list[Column]:
        return [
            F.min(F.when(state.isNotNull(), F.col("access_time"))).alias("access_time")
        ]

    visits = access_log.select(F.col("by_who").alias("id"), "access_time", *states)
    return (
        aggregate_states(visits, ["id"], latest_visit_aggregates, states)
        if states
        else visits
    )


def profiles_by_nationality(
    profiles: DataFrame, nationality: str = "American"
) -> DataFrame:
    """Return the name and hobby of every user with the given nationality."""
    return project(
        filter_equals(profiles, "nationality", nationality), ["name", "hobby"]
    )


def top_pages(
    profiles: DataFrame, access_log: DataFrame, k: int = 10, summarise: Summarise = call
) -> DataFrame:
    """Return the owners of the `k` most visited pages.

    Ties are broken by ascending id. A page with no matching profile counts toward `k` but is not returned.
    """
    pages = top_k(
        summarise(visits_per_page, access_log), "visits", k, "what_page"
    ).withColumnRenamed("what_page", "id")
    return semi_join(profiles.select("id", "name", "nationality"), pages, "id")


def nationality_counts(profiles: DataFrame) -> DataFrame:
    """Count users by nationality, treating null as its own group."""
    return count_by(profiles, ["nationality"], "user_count")


def friend_counts(
    profiles: DataFrame, friendships: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Count friends per user, including users with none.

    `strategy` selects the join: "auto" lets Spark choose, "shuffle" hints a sort-merge join, and
    "broadcast" broadcasts the counts if they are small enough.
    """
    return with_friend_counts(profiles, friends_per_person(friendships), strategy)


def with_friend_counts(
    profiles: DataFrame, counts: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Compute `friend_counts` from the output of `friends_per_person`."""
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"strategy must be one of {JOIN_STRATEGIES}, not {strategy!r}")
    users = profiles.select("id", "name")
    if strategy == "broadcast":
        return broadcast_lookup(users, materialize(counts), "id", {"friend_count": 0})
    if strategy == "shuffle":
        counts = counts.hint("merge")
    return left_join_default(users, counts, "id", {"friend_count": 0})


def access_summary(
    profiles: DataFrame, access_log: DataFrame, summarise: Summarise = call
) -> DataFrame:
    """Return each user's total visits made and distinct pages visited, as counts and as report text."""
    zeros = {"total_accesses": 0, "distinct_pages": 0}
    summary = left_join_default(
        profiles.select("id", "name"),
        summarise(accesses_per_visitor, access_log),
        "id",
        zeros,
    )
    return format_access_report(summary)


def format_access_report(summary: DataFrame) -> DataFrame:
    """Add a `report` column that formats `total_accesses` and `distinct_pages` as text."""
    return summary.withColumn(
        "report", access_report_text(F.col("total_accesses"), F.col("distinct_pages"))
    )


def friend_pairs(
    friendships: DataFrame, access_log: DataFrame, states: Sequence[str] = ()
) -> DataFrame:
    """Return distinct friend pairs (low_id, high_id), with `by_low` and `by_high` flagging who visited the other."""
    friends = friendships.select(
        F.col("person_a").alias("by_who"), F.col("person_b").alias("what_page"), *states
    )
    visits = access_log.select(
        "by_who", "what_page", *states, F.lit(True).alias("visit")
    )
    edges = drop_nulls(
        union_all([friends.withColumn("visit", F.lit(False)), visits]),
        "by_who",
        "what_page",
    )
    is_visit = F.col("visit")
    low_to_high = F.col("by_who") <= F.col("what_page")
    low_id = F.least("by_who", "what_page").alias("low_id")
    high_id = F.greatest("by_who", "what_page").alias("high_id")
    conditions = {
        "friends": ~is_visit,
        "by_low": is_visit & low_to_high,
        "by_high": is_visit & ~low_to_high,
    }
    return aggregate_flags_by_key(
        edges, [low_id, high_id], conditions, "friends", states
    )


def friend_visits(
    friendships: DataFrame, access_log: DataFrame, summarise: Summarise = call
) -> DataFrame:
    """Return one (user_id, friend_id, visited) row per direction of each friendship. Supports streaming inputs.

    Both tables are unioned and aggregated once by unordered pair. Hot pairs are therefore combined
    map-side before the shuffle, and friendships are exploded into both directions only after it.
    """
    low_to_high = F.col("up")
    edges = summarise(friend_pairs, friendships, access_log).withColumn(
        "up", F.explode(F.lit([True, False]))
    )
    return edges.filter(low_to_high | (F.col("low_id") != F.col("high_id"))).select(
        F.when(low_to_high, F.col("low_id"))
        .otherwise(F.col("high_id"))
        .alias("user_id"),
        F.when(low_to_high, F.col("high_id"))
        .otherwise(F.col("low_id"))
        .alias("friend_id"),
        F.when(low_to_high, F.col("by_low"))
        .otherwise(F.col("by_high"))
        .alias("visited"),
    )


def unvisited_friends(
    friendships: DataFrame, access_log: DataFrame, summarise: Summarise = call
) -> DataFrame:
    """Return friend pairs where the user never visited the friend, evaluating each direction independently."""
    return (
        friend_visits(friendships, access_log, summarise)
        .filter(~F.col("visited"))
        .drop("visited")
    )


def inactive_users(
    profiles: DataFrame,
    access_log: DataFrame,
    idle_minutes: int = IDLE_MINUTES,
    include_never_active: bool = False,
    summarise: Summarise = call,
) -> DataFrame:
    """Return users whose latest visit is more than `idle_minutes` old.

    Users with no visits, or only null access times, are included only if `include_never_active` is set.
    """
    users = profiles.select("id", "name")
    visits = summarise(visit_times, access_log)
    if include_never_active:
        return anti_join(
            users, visits.filter(F.col("access_time") <= idle_minutes), "id"
        )
    idle_visitors = having_above(
        visits, ["id"], F.min("access_time").alias("last_access"), idle_minutes
    )
    return semi_join(users, idle_visitors, "id")


def popular_users(friendships: DataFrame) -> DataFrame:
    """Return the ids whose friend count is strictly above the mean for users with at least one friend."""
    return with_above_mean_friends(friends_per_person(friendships))


def with_above_mean_friends(counts: DataFrame) -> DataFrame:
    """Compute `popular_users` from the output of `friends_per_person`."""
    return filter_above_mean(counts, "friend_count").select("id")


def mean_friend_count(friendships: DataFrame) -> DataFrame:
    """Return the popularity threshold as a single row: (total, people, mean, mean_truncated)."""
    return global_mean(
        friends_per_person(friendships), "friend_count"
    ).withColumnRenamed("n", "people")

"""Friendship analytics: growth over time, ties between nationalities and comparisons with the access log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.functions.calendar import from_yymmdd, to_yymmdd
from kithlens.graph.network import FriendGraph, friend_pairs
from kithlens.graph.triangles import with_mutual_flag
from kithlens.model import BEFRIENDED, IDLE_MINUTES
from kithlens.operators.aggregates import count_by, min_per_key, sum_by
from kithlens.operators.edges import dedupe_undirected, with_ordered_endpoints
from kithlens.operators.filters import drop_nulls
from kithlens.operators.joins import union_all
from kithlens.operators.ordering import running_totals
from kithlens.storage.scratch import materialize

TRAFFIC_SOURCES = ("unknown", "self", "friends", "friends_of_friends", "strangers")


def distinct_friendships(friendships: DataFrame) -> DataFrame:
    """Deduplicate friendships to the lowest `rel_id` per pair, with the pair's row count. Self-loops are dropped."""
    return dedupe_undirected(friendships, "person_a", "person_b", "rel_id")


def encode_yymmdd(df: DataFrame, date_col: str) -> DataFrame:
    """Add a `yymmdd` column with `date_col` formatted as six digits."""
    return df.withColumn("yymmdd", to_yymmdd(F.col(date_col)))


def friendship_dates(friendships: DataFrame) -> DataFrame:
    """Parse each friendship's start date and re-encode it as exactly six digits. Invalid dates become null."""
    dates = friendships.select(
        "rel_id", from_yymmdd(F.col("since_yymmdd")).alias("since_date")
    )
    return encode_yymmdd(dates, "since_date")


def friendship_growth(friendships: DataFrame) -> DataFrame:
    """Return monthly counts of new friend pairs and people, their running totals and the mean friend count.

    A pair is dated by its earliest valid date, and a person by their earliest pair.
    """
    dated_edges = with_ordered_endpoints(
        friendships, "person_a", "person_b"
    ).withColumn("month_start", F.trunc(from_yymmdd(F.col("since_yymmdd")), "month"))
    pairs = materialize(
        min_per_key(
            dated_edges, ["low_id", "high_id"], "month_start", "month_start"
        ).dropna()
    )
    endpoints = pairs.select(
        F.explode(F.array("low_id", "high_id")).alias("id"), "month_start"
    )
    people = min_per_key(endpoints, ["id"], "month_start", "month_start")
    counts = union_all(
        [
            count_by(pairs, ["month_start"], "new_pairs"),
            count_by(people, ["month_start"], "new_people"),
        ]
    )
    monthly_totals = running_totals(
        sum_by(counts, ["month_start"]),
        ["month_start"],
        {"total_pairs": "new_pairs", "total_people": "new_people"},
    )
    return monthly_totals.withColumn(
        "mean_friends", 2 * F.col("total_pairs") / F.col("total_people")
    )


def nationality_ties(profiles: DataFrame, friendships: DataFrame) -> DataFrame:
    """Count friend pairs per nationality pair and compute their `lift` over random pairing."""
    nationalities = profiles.select("id", "nationality").filter(
        F.col("nationality").isNotNull()
    )
    pairs = (
        friend_pairs(friendships)
        .join(nationalities.toDF("low_id", "low"), "low_id")
        .join(nationalities.toDF("high_id", "high"), "high_id")
        .select(
            F.least("low", "high").alias("nationality_a"),
            F.greatest("low", "high").alias("nationality_b"),
        )
    )
    counts = materialize(count_by(pairs, pairs.columns, "friend_pairs"))
    endpoints = counts.select(
        F.explode(F.array("nationality_a", "nationality_b")).alias("nationality"),
        "friend_pairs",
    )
    degree_sums = materialize(sum_by(endpoints, ["nationality"]))
    permutations = F.when(
        F.col("nationality_a") == F.col("nationality_b"), 1.0
    ).otherwise(2.0)
    expected = (
        permutations
        * F.col("ends_a")
        * F.col("ends_b")
        / (4 * counts.agg(F.sum("friend_pairs")).scalar())
    )
    return (
        counts.join(degree_sums.toDF("nationality_a", "ends_a"), "nationality_a")
        .join(degree_sums.toDF("nationality_b", "ends_b"), "nationality_b")
        .select(
            "nationality_a",
            "nationality_b",
            "friend_pairs",
            (F.col("friend_pairs") / expected).alias("lift"),
        )
    )


def friendship_upkeep(
    friendships: DataFrame, access_log: DataFrame, recent_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Return the visit count in each direction and an `upkeep` status for every friend pair.

    The status is "mutual" or "one_way" based on visits within `recent_minutes`, otherwise "faded" if
    the pair has any visits and "never" if it has none.
    """
    is_low_to_high = F.col("by_who") < F.col("what_page")
    visits = with_ordered_endpoints(access_log, "by_who", "what_page").select(
        "low_id",
        "high_id",
        is_low_to_high.alias("by_low"),
        (F.col("access_time") <= recent_minutes).alias("recent"),
    )
    friends = with_ordered_endpoints(friendships, "person_a", "person_b").select(
        "low_id", "high_id"
    )
    is_by_low = F.col("by_low")
    is_recent = F.col("recent")
    pairs = (
        union_all([visits, friends.withColumn("friends", F.lit(True))])
        .groupBy("low_id", "high_id")
        .agg(
            F.bool_or("friends").alias("friends"),
            F.count_if(is_by_low).alias("visits_by_low"),
            F.count_if(~is_by_low).alias("visits_by_high"),
            F.bool_or(is_by_low & is_recent).alias("low_recent"),
            F.bool_or(~is_by_low & is_recent).alias("high_recent"),
        )
    )
    status = (
        F.when(F.col("low_recent") & F.col("high_recent"), "mutual")
        .when(F.col("low_recent") | F.col("high_recent"), "one_way")
        .when(F.col("visits_by_low") + F.col("visits_by_high") > 0, "faded")
        .otherwise("never")
    )
    return pairs.filter("friends").select(
        "low_id", "high_id", "visits_by_low", "visits_by_high", status.alias("upkeep")
    )


def unconfirmed_friend_adds(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Return friend-add events with no matching friendship, including events with a null id."""
    pairs = drop_nulls(friendships, "person_a", "person_b").select(
        F.least("person_a", "person_b").alias("low_id"),
        F.greatest("person_a", "person_b").alias("high_id"),
    )
    adds = access_log.filter(F.col("access_type") == BEFRIENDED).drop("access_type")
    has_both_ids = F.col("by_who").isNotNull() & F.col("what_page").isNotNull()
    low = F.when(has_both_ids, F.least("by_who", "what_page"))
    high = F.greatest("by_who", "what_page")
    return adds.join(
        materialize(pairs.distinct()),
        (low == F.col("low_id")) & (high == F.col("high_id")),
        "left_anti",
    )


def page_traffic_sources(graph: FriendGraph, access_log: DataFrame) -> DataFrame:
    """Break down each page's visits into `TRAFFIC_SOURCES` by the visitor's graph distance from the owner.

    Only pairs that appear in the access log are checked for a mutual friend.
    """
    pairs = count_by(
        drop_nulls(access_log, "what_page"), ["by_who", "what_page"], "visits"
    )
    label = (
        F.when(F.col("by_who").isNull(), "unknown")
        .when(F.col("by_who") == F.col("what_page"), "self")
        .when(F.col("are_friends"), "friends")
    )
    pairs = materialize(
        graph.mark_friends(pairs, "by_who", "what_page").select(
            *pairs.columns, label.alias("source")
        )
    )
    non_friends = with_mutual_flag(
        pairs.filter(F.col("source").isNull()), graph, "by_who", "what_page"
    ).withColumn(
        "source",
        F.when(F.col("has_mutual"), "friends_of_friends").otherwise("strangers"),
    )
    labeled_pairs = union_all([drop_nulls(pairs, "source"), non_friends])
    pivot_cols = [
        F.when(F.col("source") == name, F.col("visits")).alias(f"from_{name}")
        for name in TRAFFIC_SOURCES
    ]
    return sum_by(labeled_pairs.select("what_page", *pivot_cols), ["what_page"])

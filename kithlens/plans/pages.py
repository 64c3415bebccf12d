"""Page audience and engagement metrics. Pages are not required to have a matching profile."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.model import (
    BEFRIENDED,
    MINUTES_PER_DAY,
    LIKED,
    NOTED,
    REPORTED,
    SESSION_GAP_MINUTES,
    VIEWED,
)
from kithlens.operators.aggregates import count_by, sum_by
from kithlens.operators.edges import distinct_pairs
from kithlens.operators.filters import drop_nulls
from kithlens.operators.ordering import (
    running_totals,
    range_partition,
    top_k_per_group,
    with_lag,
)
from kithlens.operators.overlap import top_overlaps
from kithlens.plans.activity import get_visitor_nationalities
from kithlens.session import small_tasks
from kithlens.storage.scratch import materialize


def page_audience(access_log: DataFrame) -> DataFrame:
    """Count the visits, visitors, repeat visitors and reporters of each page, and rank pages by visits.

    Ties share a rank. Ranks are derived from a histogram of visit counts to avoid a global sort of the pages.
    """
    per_visitor = (
        drop_nulls(access_log, "what_page")
        .groupBy("what_page", "by_who")
        .agg(
            F.count("*").alias("visits"),
            F.bool_or(F.col("access_type") == REPORTED).alias("reported"),
        )
    )
    has_visitor_id = F.col("by_who").isNotNull()
    page_stats = materialize(
        per_visitor.groupBy("what_page").agg(
            F.sum("visits").alias("visits"),
            F.count("by_who").alias("visitors"),
            F.count_if(has_visitor_id & (F.col("visits") > 1)).alias("repeat_visitors"),
            F.count_if(has_visitor_id & F.col("reported")).alias("reporters"),
        )
    )
    histogram = running_totals(
        count_by(page_stats, ["visits"], "pages"),
        [F.desc("visits")],
        {"so_far": "pages"},
    )
    ranks = materialize(
        histogram.select(
            "visits", (F.col("so_far") - F.col("pages") + 1).alias("visit_rank")
        )
    )
    return page_stats.join(ranks, "visits").select(*page_stats.columns, "visit_rank")


def top_pages_per_nationality(
    profiles: DataFrame, access_log: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` most visited pages per visitor nationality, with the owner's name where available."""
    pair_counts = count_by(
        drop_nulls(access_log, "by_who", "what_page"), ["by_who", "what_page"], "visits"
    )
    visits = pair_counts.join(
        drop_nulls(get_visitor_nationalities(profiles), "nationality"), "by_who"
    )
    counts = sum_by(visits.drop("by_who"), ["nationality", "what_page"])
    top_pages = top_k_per_group(
        counts, ["nationality"], [F.desc("visits"), "what_page"], k
    )
    owners = profiles.select(
        F.col("id").alias("what_page"), F.col("name").alias("owner_name")
    )
    return top_pages.join(owners, "what_page", "left").select(
        "nationality", "place", "what_page", "visits", "owner_name"
    )


def engagement_funnel(access_log: DataFrame) -> DataFrame:
    """Count the users at each funnel stage per page: view, then like or note, then friend add.

    Each stage must occur in a later minute than the previous one. Visits to a user's own page are excluded.
    """
    access_time = F.col("access_time")
    access_type = F.col("access_type")
    key_cols = ["what_page", "by_who"]
    visits = access_log.filter(
        (F.col("by_who") != F.col("what_page")) & access_time.isNotNull()
    )
    viewers = (
        visits.filter(access_type.isin(VIEWED, BEFRIENDED))
        .groupBy(key_cols)
        .agg(
            F.max(F.when(access_type == VIEWED, access_time)).alias("first_view"),
            F.min(F.when(access_type == BEFRIENDED, access_time)).alias("last_add"),
        )
        .filter(F.col("first_view").isNotNull())
    )
    reactions = (
        visits.filter(access_type.isin(LIKED, NOTED))
        .select(*key_cols, "access_time")
        .distinct()
    )
    journeys = (
        viewers.join(reactions, key_cols, "left")
        .groupBy(*key_cols, "last_add")
        .agg(
            F.max(F.when(access_time < F.col("first_view"), access_time)).alias(
                "first_reaction"
            )
        )
    )
    return journeys.groupBy("what_page").agg(
        F.count("*").alias("viewers"),
        F.count("first_reaction").alias("engaged"),
        F.count_if(F.col("last_add") < F.col("first_reaction")).alias("befriended"),
    )


def trending_pages(access_log: DataFrame, min_visits: int = 10) -> DataFrame:
    """Return the days on which a page's visits reached `min_visits` and exceeded its total for the prior 7 days."""
    visits = drop_nulls(access_log, "what_page", "access_time")
    daily = count_by(
        visits.withColumn("days_ago", floor_div("access_time", MINUTES_PER_DAY)),
        ["what_page", "days_ago"],
        "visits",
    )
    prior_week_window = (
        Window.partitionBy("what_page").orderBy("days_ago").rangeBetween(1, 7)
    )
    with_baseline = daily.withColumn(
        "week_before", F.coalesce(F.sum("visits").over(prior_week_window), F.lit(0))
    )
    return with_baseline.filter(
        (F.col("visits") >= min_visits) & (F.col("visits") > F.col("week_before"))
    )


def co_visited_pages(
    access_log: DataFrame, k: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each page's top `k` other pages by shared visitor count, requiring at least `min_shared`.

    Counts are exact, and crawlers are not filtered out.
    """
    visits = drop_nulls(access_log, "what_page", "by_who")
    with small_tasks(access_log):
        page_visitors = materialize(
            distinct_pairs(visits, "what_page", "by_who").toDF("item", "tag")
        )
    return top_overlaps(page_visitors, k, min_shared).toDF(
        "what_page", "place", "other_page", "shared_visitors"
    )


def next_pages(
    access_log: DataFrame, k: int = 5, gap: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return each page's `k` most frequent transitions to another page within a session, with their counts.

    Visits in the same minute are ordered by access id. Duplicate rows do not affect the result.
    """
    visits = drop_nulls(access_log, "by_who", "what_page", "access_time").select(
        "by_who", "access_id", F.struct("what_page", "access_time").alias("visit")
    )
    with small_tasks(access_log):
        sorted_visits = range_partition(
            visits.distinct(), ["by_who", F.desc("visit.access_time"), "access_id"]
        )
        transitions = (
            with_lag(sorted_visits, "by_who", "visit", "before")
            .filter(F.col("before.access_time") - F.col("visit.access_time") <= gap)
            .select("before.what_page", F.col("visit.what_page").alias("next_page"))
            .filter(F.col("what_page") != F.col("next_page"))
        )
        top_pages = top_k_per_group(
            count_by(transitions, transitions.columns, "moves"),
            ["what_page"],
            [F.desc("moves"), "next_page"],
            k,
        )
        return materialize(top_pages.select("what_page", "place", "next_page", "moves"))

"""Approximate aggregations using Spark's mergeable sketches, whose size is bounded regardless of input size."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.graph.circles import AdjacencyPartition
from kithlens.graph.network import FriendGraph
from kithlens.model import MINUTES_PER_DAY
from kithlens.operators.aggregates import count_by
from kithlens.operators.filters import drop_nulls
from kithlens.operators.joins import left_join_default, multi_left_join
from kithlens.operators.ordering import top_k
from kithlens.operators.spans import filter_valid_visits
from kithlens.plans.activity import get_visitor_nationalities
from kithlens.plans.reports import friends_per_person, visits_per_page
from kithlens.sketches.slots import serialize_sketches, build_hll_registers
from kithlens.sources.tables import save_table
from kithlens.storage.scratch import materialize

# A distinct-count sketch of size 2^bits has a relative standard error of about 1 / sqrt(2^bits).
PAGE_BITS = 12
VISITOR_BITS = 13
AUDIENCE_BITS = 15
REACH_BITS = 10

# Collisions cause large errors at low cardinality, so sets that fill at most this many registers are counted exactly.
EXACT_REACH_REGISTERS = 96

# Reporting period lengths for reach, in days.
REACH_PERIOD_DAYS = (1, 7, 30, 90)

# Number of groups used to pre-merge the per-task frequent-items sketches before the final merge.
MERGE_GROUPS = 256


def approx_distinct_pages(profiles: DataFrame, access_log: DataFrame) -> DataFrame:
    """Return each user's exact visit count and approximate distinct page count, using a 4 KB sketch."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("what_page", PAGE_BITS))
    visitor_stats = (
        drop_nulls(access_log, "by_who")
        .groupBy(F.col("by_who").alias("id"))
        .agg(
            F.count("*").alias("total_accesses"),
            F.least(estimate, F.count("what_page")).alias("approx_pages"),
        )
    )
    return left_join_default(
        profiles.select("id"),
        visitor_stats,
        "id",
        {"total_accesses": 0, "approx_pages": 0},
    )


def daily_reach(profiles: DataFrame, access_log: DataFrame) -> DataFrame:
    """Return exact `visits` and a `visitors` HLL sketch (at most 8 KB) per visitor nationality and day."""
    daily_visits = count_by(
        filter_valid_visits(access_log).withColumn(
            "day", floor_div("access_time", MINUTES_PER_DAY)
        ),
        ["by_who", "day"],
    )
    return (
        daily_visits.join(get_visitor_nationalities(profiles), "by_who", "left")
        .groupBy("nationality", "day")
        .agg(
            F.sum("n").alias("visits"),
            F.hll_sketch_agg("by_who", VISITOR_BITS).alias("visitors"),
        )
    )


def roll_up_reach(
    daily_df: DataFrame, spans: Sequence[int] = REACH_PERIOD_DAYS
) -> DataFrame:
    """Roll up `daily_reach` rows into visits and approximate distinct visitors for periods of `spans` days."""
    periods = [
        F.struct(F.lit(span).alias("span_days"), floor_div("day", span).alias("period"))
        for span in spans
    ]
    return (
        daily_df.select("*", F.inline(F.array(*periods)))
        .groupBy("nationality", "span_days", "period")
        .agg(
            F.sum("visits").alias("visits"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("approx_visitors"),
        )
    )


def approx_reach_rollup(
    profiles: DataFrame,
    access_log: DataFrame,
    summaries: str,
    spans: Sequence[int] = REACH_PERIOD_DAYS,
) -> DataFrame:
    """Save daily reach sketches to a new table at `summaries` and roll them up into longer periods."""
    return roll_up_reach(
        save_table(daily_reach(profiles, access_log), summaries), spans
    )


def approx_heavy_pages(
    access_log: DataFrame, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find heavy hitters: every page with at least `share` of all visits, and none below `share` - `error`.

    A frequent-items sketch with m counters never undercounts a tracked page, and overcounts by
    at most 3.5 / m of the total row count.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    num_counters = math.ceil(4 / error)
    max_pages = min(num_counters, math.ceil(1 / (share - error)))
    visits = drop_nulls(access_log, "what_page").select("what_page")
    partial_sketches = visits.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(what_page, {num_counters})").alias("sketch"),
        F.count("*").alias("visits"),
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input produces no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("visits").alias("visits"),
    )
    top_pages = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_pages})")).alias(
        "what_page", "approx_visits"
    )
    return (
        merged.select(top_pages, "visits")
        .filter(F.col("approx_visits") / F.col("visits") >= share)
        .drop("visits")
    )


def approx_activity_quantiles(
    profiles: DataFrame,
    friendships: DataFrame,
    access_log: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of friend count, visits and idle time per nationality, with at most 0.1% rank error."""
    visitor_stats = access_log.groupBy(F.col("by_who").alias("id")).agg(
        F.count("*").alias("total_accesses"), F.min("access_time").alias("last_access")
    )
    defaults = {"friend_count": 0, "total_accesses": 0}
    users = multi_left_join(
        profiles, [friends_per_person(friendships), visitor_stats], "id", defaults
    )
    metrics = users.unpivot(
        "nationality", [*defaults, "last_access"], "metric", "value"
    ).filter(F.col("value").isNotNull())
    summaries = metrics.groupBy("nationality", "metric").agg(
        F.count("*").alias("user_count"),
        F.percentile_approx(
            "value", [percent / 100 for percent in percents], accuracy=1000
        ).alias("values"),
    )
    percentiles = F.explode(F.map_from_arrays(F.lit(list(percents)), "values")).alias(
        "pct", "approx_value"
    )
    return summaries.select("*", percentiles).select(
        "nationality", "metric", "pct", "user_count", "approx_value"
    )


def approx_audience_overlap(access_log: DataFrame, k: int = 10) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of the `k` most visited pages."""
    top_pages = F.broadcast(
        top_k(visits_per_page(access_log), "visits", k, "what_page")
    )
    audiences = (
        access_log.join(top_pages, "what_page", "left_semi")
        .groupBy("what_page")
        .agg(F.theta_sketch_agg("by_who", AUDIENCE_BITS).alias("audience"))
    )
    # The k sketches fit in one row, so collect them into an array and pair each with those after it.
    collected = audiences.agg(
        F.sort_array(F.collect_list(F.struct("what_page", "audience"))).alias("pages")
    )
    exploded = collected.select("pages", F.posexplode("pages").alias("position", "a"))
    pairs = exploded.select(
        "a", F.explode(F.slice("pages", F.col("position") + 2, k)).alias("b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.audience", "b.audience", AUDIENCE_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.audience", "b.audience")
    )
    return pairs.select(
        "a.what_page", "b.what_page", union_size, F.least(intersection_size, union_size)
    ).toDF("page_a", "page_b", "approx_either", "approx_both")


def approx_hop_reach(graph: FriendGraph) -> DataFrame:
    """Return each user's exact friend count and the approximate number of users within two and three hops.

    A user's HyperLogLog sketch for n + 1 hops is the union (register-wise maximum) of their friends'
    n-hop sketches. Each sketch takes 1 KB regardless of cardinality.
    """
    adjacency = graph.circles
    reach_cols = ["approx_within_2", "approx_within_3"]
    members = graph.circles.tables("members")
    two_hop_sketches = materialize(
        adjacency.pool(_build_friend_sketches, 2**REACH_BITS, np.maximum, members)
    )
    three_hop_sketches = adjacency.pool(
        lambda part: part.pooled, 2**REACH_BITS, np.maximum, two_hop_sketches
    )
    friend_sets = materialize(
        adjacency.rows(
            _collect_small_friend_sets,
            "id bigint, friends bigint, circle array<bigint>",
            members,
        )
    )
    users = friend_sets
    exact_sets = friend_sets.selectExpr("id", "circle AS reached").dropna()
    lower_bound_col = "friends"
    for col_name, sketches in zip(
        reach_cols, (two_hop_sketches, three_hop_sketches), strict=True
    ):
        estimate = F.when(~F.col("few"), F.hll_sketch_estimate("reached") - 1).alias(
            col_name
        )
        serialized = adjacency.rows(
            _build_merged_sketches, "id bigint, few boolean, reached binary", sketches
        )
        users = users.join(serialized.select("id", estimate), "id")
    users = materialize(
        users.withColumn("circle", F.when(F.isnull(reach_cols[0]), F.col("circle")))
    )
    result = users.drop("circle")
    for col_name in reach_cols:
        # A union fills every register its inputs fill, so all members of these friend sets are in `exact_sets`.
        edges = users.filter(F.isnull(col_name)).select(
            "id", F.explode("circle").alias("member")
        )
        grouped = edges.join(exact_sets.toDF("member", "reached"), "member").groupBy(
            "id"
        )
        exact_sets = materialize(
            grouped.agg(
                F.array_distinct(F.flatten(F.collect_list("reached"))).alias("reached")
            )
        )
        count = F.greatest(
            F.coalesce(col_name, F.array_size("reached") - 1), lower_bound_col
        )
        result = (
            result.join(exact_sets, "id", "left")
            .withColumn(col_name, count)
            .drop("reached")
        )
        lower_bound_col = col_name
    return result


def _build_friend_sketches(part: AdjacencyPartition) -> np.ndarray:
    return build_hll_registers(part.owners, part.members, len(part.ids), REACH_BITS)


def _collect_small_friend_sets(part: AdjacencyPartition) -> dict:
    """Return each user's friend count, plus `circle` (the user and their friends) if small enough to count exactly."""
    is_large = (
        np.count_nonzero(_build_friend_sketches(part), axis=1) > EXACT_REACH_REGISTERS
    )
    offsets = pa.array(
        np.append(0, np.where(is_large, 0, part.friends + 1).cumsum()), pa.int32()
    )
    friend_sets = pa.ListArray.from_arrays(
        offsets, part.members[~is_large[part.owners]], mask=pa.array(is_large)
    )
    return {"id": part.ids, "friends": part.friends, "circle": friend_sets}


def _build_merged_sketches(part: AdjacencyPartition) -> dict:
    """Return each user's serialized sketch and a `few` flag marking sets small enough to count exactly."""
    registers = part.pooled
    return {
        "id": part.ids,
        "few": np.count_nonzero(registers, axis=1) <= EXACT_REACH_REGISTERS,
        "reached": serialize_sketches(registers),
    }

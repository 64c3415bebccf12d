"""Test the physical plan properties that let jobs scale to large, skewed tables."""

import pytest
from pyspark.sql import functions as F

from kithlens.graph import components, neighbours
from kithlens.graph.links import LinkIndex
from kithlens.graph.network import FriendGraph
from kithlens.operators.joins import broadcast_lookup
from kithlens.operators.skew import HotKeys
from kithlens.plans import activity, extracts, friendships, pages, queries
from kithlens.storage.scratch import materialize
from tests.support import (
    to_multiset,
    configured,
    get_executed_plan,
    build_adjacency_sets,
    make_friend_graph,
    random_pairs,
    shuffle_totals,
)

# Simulate a large table with a few thousand rows: disable auto-broadcast and lower the AQE skew join thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture(scope="module")
def hot_log(spark):
    """Return a skewed access log where 90% of rows share the same visitor, page and 30-minute window."""
    is_hot_key = F.col("id") % 10 > 0
    return materialize(
        spark.range(20_000, numPartitions=8).select(
            F.col("id").alias("access_id"),
            F.when(is_hot_key, 1).otherwise(F.col("id")).alias("by_who"),
            F.when(is_hot_key, 2).otherwise(F.col("id") + 1).alias("what_page"),
            F.lit("added a friendship").alias("access_type"),
            F.pmod(F.xxhash64("id"), F.lit(30)).alias("access_time"),
        )
    )


def test_nationality_filter_is_pushed_down_without_shuffle(spark, small_dir):
    plan = get_executed_plan(queries.profiles_by_nationality(spark, small_dir))
    assert "EqualTo(nationality,American)" in plan
    assert "struct<name:string,nationality:string,hobby:string>" in plan
    assert "Exchange" not in plan


def test_top_pages_prunes_columns_and_avoids_global_sort(spark, small_dir):
    plan = get_executed_plan(queries.top_pages(spark, small_dir))
    assert "struct<what_page:bigint>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_unvisited_friends_shuffles_once(spark, small_dir):
    assert (
        get_executed_plan(queries.unvisited_friends(spark, small_dir)).count("Exchange")
        == 1
    )


def test_popular_users_reuses_friend_count_exchange(spark, small_dir):
    assert "ReusedExchange" in get_executed_plan(
        queries.popular_users(spark, small_dir)
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, small_dir):
    plan_lines = get_executed_plan(
        queries.top_pages_per_nationality(spark, small_dir)
    ).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    left_df = spark.range(100)
    right_df = spark.range(50).withColumn("n", F.lit(1))
    broadcast_join_df, shuffle_join_df = (
        broadcast_lookup(left_df, right_df, "id", {"n": 0}, limit)
        for limit in (10_000, 1000)
    )
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_join_df)
    assert "Broadcast" not in get_executed_plan(shuffle_join_df)
    assert to_multiset(broadcast_join_df) == to_multiset(shuffle_join_df)


@pytest.mark.parametrize(
    "job",
    [
        lambda network: activity.visit_sessions(network.access_log),
        lambda network: friendships.unconfirmed_friend_adds(
            network.friendships, network.access_log
        ),
        lambda network: pages.top_pages_per_nationality(
            network.profiles,
            network.access_log.withColumn("what_page", F.col("access_id")),
        ),
        lambda network: extracts._filter_by_person_ids(
            network.access_log, "access_log", network.profiles, "left_anti"
        ),
        lambda network: components.label_groups_by_min_id(
            network.access_log.selectExpr("access_id id", "by_who label"), "group"
        ),
    ],
    ids=[
        "visit_sessions",
        "unconfirmed_friend_adds",
        "top_pages_per_nationality",
        "purge",
        "giant_component",
    ],
)
def test_hot_visitor_key_triggers_skew_join(spark, village, hot_log, job):
    with configured(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(
            job(village._replace(access_log=hot_log))
        )


def test_hub_user_triggers_skew_join(spark):
    graph = FriendGraph(
        spark.range(1, 20_000, numPartitions=8).selectExpr(
            "id % 1 AS low_id", "id AS high_id"
        )
    )
    with configured(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(neighbours.popular_among_friends(graph))


def test_friend_suggestions_avoids_pair_explosion_on_shared_hubs(spark):
    hub_degree = 100_000
    graph = FriendGraph(
        spark.range(3, 3 + hub_degree).selectExpr(
            "explode(array(0L, 1L, 2L)) AS low_id", "id AS high_id"
        )
    )
    suggestions_df = materialize(neighbours.friend_suggestions(graph, k=2))
    assert suggestions_df.count() == 2 * (hub_degree + 3)
    assert to_multiset(suggestions_df.filter("user_id IN (0, 3, 500)")) == to_multiset(
        [
            (0, 1, 1, hub_degree),
            (0, 2, 2, hub_degree),
            (3, 1, 4, 3),
            (3, 2, 5, 3),
            (500, 1, 3, 3),
            (500, 2, 4, 3),
        ]
    )


def test_similar_users_skips_pairs_sharing_only_hubs(spark):
    friends_expr = "explode(array(0L, 1L, 2L, -2 * id, -2 * id - 1)) AS low_id"
    graph = FriendGraph(
        spark.range(3, 60_000).selectExpr(friends_expr, "id AS high_id")
    )
    assert to_multiset(neighbours.similar_users(graph)) == to_multiset(
        [(0, 1, 1.0), (0, 2, 1.0), (1, 2, 1.0)]
    )


def test_link_index_splits_hub_across_partitions_and_avoids_reshuffle(spark):
    edges_df = materialize(
        spark.range(4000).selectExpr("if(id % 2 = 0, 0, id) AS source", "id AS target")
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), LinkIndex(
        edges_df, 100
    ) as index:
        joined_df = index.follow(spark.range(4000).withColumn("value", F.col("id") + 7))
        assert get_executed_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert to_multiset(joined_df) == to_multiset(
            (source, target, source + 7) for source, target in edges_df.collect()
        )
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert max(row["count"] for row in partition_sizes_df.collect()) < 1400


def test_exact_duplicate_accounts_are_grouped_without_pair_explosion(spark, village):
    edges_df = spark.range(100, 100_100).selectExpr(
        "explode(sequence(1L, 5L)) AS low_id", "id AS high_id"
    )
    groups = components.duplicate_accounts(
        FriendGraph(edges_df), village.profiles
    ).groupBy("main_account", "accounts")
    assert to_multiset(groups.count()) == to_multiset(
        [(100, 100_000, 100_000), (1, 5, 5)]
    )


def test_near_duplicate_accounts_are_grouped_without_pair_explosion(spark, village):
    overlapping_friends_expr = "explode(array(1L, 2L, 3L, 4L, 5L, -id)) AS low_id"
    edges_df = spark.range(100, 50_100).selectExpr(
        overlapping_friends_expr, "id AS high_id"
    )
    groups = components.duplicate_accounts(
        FriendGraph(edges_df), village.profiles
    ).groupBy("main_account", "accounts")
    assert to_multiset(groups.count()) == to_multiset(
        [(100, 50_000, 50_000), (1, 5, 5)]
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, hot_log):
    lookup_df = spark.range(10_000).selectExpr("id AS what_page", "-id AS value")
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = HotKeys(hot_log.select("what_page"), 100).join(
            hot_log, lookup_df, "what_page", "left"
        )
        assert to_multiset(joined_df) == to_multiset(
            hot_log.join(lookup_df, "what_page", "left")
        )
        assert (
            max(
                row["count"]
                for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 6000
        )


def test_duplicate_accounts_avoids_shuffling_a_row_per_match(spark, village):
    edges = random_pairs(0, 600, 18_000)
    edges += [(-1, friend) for friend in sorted(build_adjacency_sets(edges)[7])[5:]]
    graph = make_friend_graph(spark, edges)
    with shuffle_totals(spark) as shuffle_metrics:
        duplicates_df = components.duplicate_accounts(graph, village.profiles)
        assert to_multiset(
            duplicates_df.select("id", "main_account", "accounts")
        ) == to_multiset([(-1, -1, 2), (7, -1, 2)])
    assert shuffle_metrics["rows"] < 6 * len(edges)

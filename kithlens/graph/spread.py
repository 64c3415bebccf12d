"""Propagation through the friendship graph: activity feeds and like cascades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.graph.network import FriendGraph
from kithlens.model import LIKED, NOTED, MINUTES_PER_QUARTER
from kithlens.operators.aggregates import count_by, min_per_key
from kithlens.operators.filters import drop_nulls
from kithlens.operators.joins import left_join_default
from kithlens.operators.ordering import top_k_per_group
from kithlens.operators.overlap import HUB_SIZE
from kithlens.session import estimate_num_partitions
from kithlens.storage.scratch import ScratchParts, ScratchTable, materialize

# Page lists up to this length are fanned out in full. Pages of more active friends are looked up with a join.
MAX_LISTED_PAGES = 100

_LIKE_KEYS = ["what_page", "by_who"]
_STORY_KEYS = ["user_id", "what_page"]
_RECENCY_ORDER = ["access_time", "what_page"]


def friend_activity_feed(
    graph: FriendGraph, access_log: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` pages that each user's friends most recently liked or left a note on, excluding the user's own.

    Each story holds the latest reaction, with ties broken by smallest friend id, and counts all friends
    who ever reacted to the page. Stories from the same minute are ordered by page id. Only a friend's latest
    `k` + 1 pages can appear in a feed, so the cost is linear in the number of edges regardless of activity.
    Pages are shuffled as one array per edge and exploded only in the task that builds the feed.
    """
    reactions = _reactions(access_log, LIKED, NOTED).withColumnRenamed(
        "by_who", "friend_id"
    )
    latest_reactions = materialize(
        min_per_key(reactions, ["friend_id", "what_page"], "access_time", "access_time")
    )
    links = graph.links.toDF("user_id", "friend_id")
    page_lists = materialize(_page_lists(latest_reactions, k + 1))
    hubs = materialize(
        graph.degrees.filter(F.col("friends") > HUB_SIZE).select(
            F.col("id").alias("user_id")
        )
    )
    non_hub_candidates, hub_candidates = (
        links.join(hubs, "user_id", how).join(page_lists, "friend_id")
        for how in ("anti", "semi")
    )
    # A hub has too many candidates for one task, so they are aggregated by (user, page) instead.
    non_hub_candidates = non_hub_candidates.repartition(
        estimate_num_partitions(graph.spark, graph.pairs.count() * (k + 1)), "user_id"
    )
    feed = materialize(
        _latest_stories(non_hub_candidates, k).union(_latest_stories(hub_candidates, k))
    )

    truncated_ids = materialize(page_lists.filter(~F.col("whole")).select("friend_id"))
    lookups = feed.select(_STORY_KEYS).join(
        links.join(truncated_ids, "friend_id", "semi").hint("merge"), "user_id"
    )
    matches = lookups.join(
        latest_reactions.join(truncated_ids, "friend_id", "semi"),
        ["friend_id", "what_page"],
        "semi",
    )
    with_counts = left_join_default(
        feed, count_by(matches, _STORY_KEYS), _STORY_KEYS, {"n": 0}
    )
    with_counts = with_counts.withColumn("acting_friends", F.col("listed") + F.col("n"))
    return with_counts.select(
        "user_id", "place", "what_page", "friend_id", "access_time", "acting_friends"
    )


def _page_lists(reactions: DataFrame, num_recent: int) -> DataFrame:
    """Return (friend_id, whole, pages, times) with each friend's latest `num_recent` pages and their times.

    If `whole` is true, `pages` also includes all of the friend's older pages.
    """
    max_pages = max(MAX_LISTED_PAGES, num_recent)
    latest = top_k_per_group(reactions, ["friend_id"], _RECENCY_ORDER, max_pages + 1)
    page_lists = latest.groupBy("friend_id").agg(
        F.sort_array(F.collect_list(F.struct(*_RECENCY_ORDER))).alias("acts")
    )
    is_complete = F.size("acts") <= max_pages
    pages = F.slice(
        "acts.what_page", 1, F.when(is_complete, max_pages).otherwise(num_recent)
    ).alias("pages")
    return page_lists.select(
        "friend_id",
        is_complete.alias("whole"),
        pages,
        F.slice("acts.access_time", 1, num_recent).alias("times"),
    )


def _latest_stories(candidates: DataFrame, k: int) -> DataFrame:
    """Return each user's latest `k` stories; `listed` counts the friends whose untruncated list contains the page."""
    reaction = F.inline(F.arrays_zip("pages", "times")).alias(
        "what_page", "access_time"
    )
    reactions = candidates.select("user_id", "friend_id", "whole", reaction).filter(
        F.col("what_page") != F.col("user_id")
    )
    latest = F.min(
        F.when(F.col("access_time").isNotNull(), F.struct("access_time", "friend_id"))
    ).alias("newest")
    stories = (
        reactions.groupBy(_STORY_KEYS)
        .agg(latest, F.count_if("whole").alias("listed"))
        .filter("newest IS NOT NULL")
    )
    return top_k_per_group(
        stories.select(*_STORY_KEYS, "newest.*", "listed"),
        ["user_id"],
        _RECENCY_ORDER,
        k,
    )


def like_cascades(
    graph: FriendGraph, access_log: DataFrame, limit: int = MINUTES_PER_QUARTER
) -> DataFrame:
    """Return each user's first like of each page, with its parent and the cascade it belongs to.

    The parent is the friend whose first like is closest in time among those 1 to `limit` minutes earlier,
    with ties broken by smallest id. `depth` is the number of parent links to the cascade root.
    """
    likes = materialize(
        _reactions(access_log, LIKED)
        .groupBy(_LIKE_KEYS)
        .agg(F.max("access_time").alias("liked_at"))
    )
    parents = materialize(_find_parents(graph, likes, limit))
    nodes = likes.join(parents, _LIKE_KEYS, "left").join(
        _find_roots(parents), _LIKE_KEYS, "left"
    )
    nodes = materialize(
        nodes.withColumn("root_id", F.coalesce("root_id", "by_who")).fillna(
            0, ["depth"]
        )
    )
    cascade_keys = ["what_page", "root_id"]
    sizes = materialize(count_by(nodes, cascade_keys, "cascade_size"))
    return nodes.join(sizes, cascade_keys).select(*nodes.columns, "cascade_size")


def _reactions(access_log: DataFrame, *access_types: str) -> DataFrame:
    return drop_nulls(access_log, "by_who", "what_page", "access_time").filter(
        F.col("access_type").isin(*access_types)
    )


def _find_parents(graph: FriendGraph, likes: DataFrame, limit: int) -> DataFrame:
    """Return (what_page, by_who, parent_id), joining each edge from the endpoint with fewer likes."""
    like_counts = materialize(count_by(likes, ["by_who"]))
    with_counts = graph.links.join(like_counts.toDF("id", "own"), "id").join(
        like_counts.toDF("friend", "theirs"), "friend"
    )
    oriented = with_counts.filter(
        F.array("own", "id") < F.array("theirs", "friend")
    ).select("id", "friend")
    shared_likes = oriented.join(likes.toDF("what_page", "id", "own"), "id").join(
        likes.toDF("what_page", "friend", "theirs"), ["what_page", "friend"]
    )
    liked_after_friend = F.col("own") < F.col("theirs")
    candidates = shared_likes.select(
        "what_page",
        F.when(liked_after_friend, F.col("id"))
        .otherwise(F.col("friend"))
        .alias("by_who"),
        F.when(liked_after_friend, F.col("friend"))
        .otherwise(F.col("id"))
        .alias("parent_id"),
        F.try_subtract(F.greatest("own", "theirs"), F.least("own", "theirs")).alias(
            "delay"
        ),
    )
    closest_parent = F.min(F.struct("delay", "parent_id"))["parent_id"].alias(
        "parent_id"
    )
    return (
        candidates.filter(F.col("delay").between(1, limit))
        .groupBy(_LIKE_KEYS)
        .agg(closest_parent)
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Return (what_page, by_who, root_id, depth) using pointer jumping, which takes O(log depth) iterations."""
    spark = parents.sparkSession
    at_root = F.col("arrived")
    resolved = ScratchParts(spark)
    checkpoint = ScratchTable(spark)
    ancestors = unresolved = parents.withColumnRenamed(
        "parent_id", "root_id"
    ).withColumn("depth", F.lit(1))
    while True:
        updated = unresolved.join(
            ancestors.toDF("what_page", "root_id", "beyond", "more"),
            ["what_page", "root_id"],
            "left",
        )
        updated = updated.select(
            *_LIKE_KEYS,
            F.coalesce("beyond", "root_id").alias("root_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("beyond").isNull().alias("arrived"),
        )
        updated = checkpoint.store(updated, climbing=F.count_if(~at_root))
        resolved.add(updated.filter(at_root).drop("arrived"))
        if not checkpoint.metrics["climbing"]:
            return resolved.read()
        unresolved = updated.filter(~at_root).drop("arrived")
        ancestors = unresolved.union(resolved.read())

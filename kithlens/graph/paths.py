"""Shortest paths in the friendship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.graph.network import FriendGraph
from kithlens.graph.triangles import clustering_coefficients
from kithlens.operators.joins import union_all
from kithlens.operators.ordering import with_row_number, top_k
from kithlens.storage.scratch import ScratchParts, materialize


def degrees_of_separation(graph: FriendGraph, source: int | None = None) -> DataFrame:
    """Compute each user's distance in `hops` from `source` using breadth-first search.

    `via` is the smallest friend id one hop closer to the source. Both columns are null for unreachable users.
    The source defaults to the highest-degree user, with ties broken by smallest id.
    """
    if source is None:
        start = top_k(graph.degrees, "friends", 1, "id")
    else:
        start = graph.degrees.filter(F.col("id") == source)
    levels = ScratchParts(graph.spark)
    discovered = start.select("id", F.lit(None).cast("bigint").alias("via"))
    with graph.link_index() as index:
        while True:
            frontier = levels.add(
                discovered.withColumn("hops", F.lit(len(levels.parts))),
                people=F.count("*"),
            )
            if not levels.metrics["people"]:
                break
            neighbours = (
                index.follow(frontier)
                .groupBy(F.col("target").alias("id"))
                .agg(F.min("source").alias("via"))
            )
            # The graph is undirected, so any neighbour already visited is in one of the last two levels.
            discovered = neighbours.join(
                union_all(levels.parts[-2:]), "id", "left_anti"
            )
    return graph.degrees.join(levels.read(), "id", "left").select("id", "hops", "via")


def friendship_brokers(graph: FriendGraph) -> DataFrame:
    """Rank users by `chains`, the exact number of two-hop shortest paths that pass through them.

    Each path connects two non-adjacent friends of a user, so the count is the user's friend pairs minus
    their triangles. It is computed on the full graph without enumerating pairs. `open_share` is the
    fraction of friend pairs that are non-adjacent. Ties are broken by smallest id.
    """
    pair_count = floor_div(F.col("friends") * (F.col("friends") - 1), 2)
    path_count = pair_count - F.col("triangles")
    open_share = F.coalesce(F.try_divide(path_count, pair_count), F.lit(0.0))
    users = clustering_coefficients(graph).select(
        "id", "friends", path_count.alias("chains"), open_share.alias("open_share")
    )
    return with_row_number(materialize(users), [F.desc("chains"), "id"], "broker_rank")

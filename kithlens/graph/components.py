"""Connected components of the friendship graph and strongly connected components of the visit graph."""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.functions.draws import random_bits
from kithlens.graph.links import LinkIndex
from kithlens.graph.neighbours import UserSimilarityJoin, group_identical_neighbours
from kithlens.graph.network import FriendGraph, visit_links
from kithlens.operators.edges import (
    edge_endpoints,
    mirror_edges,
    with_ordered_endpoints,
)
from kithlens.operators.joins import union_all
from kithlens.session import small_tasks
from kithlens.storage.scratch import ScratchTable, materialize

# Most graphs converge within this many iterations. After that, label propagation also uses pointer jumping.
STEPS_BEFORE_SHORTCUTS = 8

# When more than this many accounts share a rare friend, they are first compared with one representative.
LARGE_GROUP_SIZE = 200


def friend_components(graph: FriendGraph, profiles: DataFrame) -> DataFrame:
    """Return every user with a profile or a friend, with the smallest id and size of their connected component."""
    all_users = component_labels(graph).join(profiles.select("id"), "id", "full")
    return label_groups_by_min_id(
        all_users.withColumn("label", F.coalesce("label", "id")), "component"
    )


def duplicate_accounts(
    graph: FriendGraph,
    profiles: DataFrame,
    min_friends: int = 5,
    min_similarity: float = 0.5,
    crowd_size: int = LARGE_GROUP_SIZE,
) -> DataFrame:
    """Find possible duplicate accounts by clustering those with similar friend sets.

    `main_account` is a cluster's smallest id, and `same_name` flags members whose name matches that account's.
    Accounts with identical friend sets are deduplicated before comparison, and large groups of near-duplicates
    are linked through one representative, so neither kind of account farm needs an all-pairs comparison.
    `crowd_size` affects only the execution plan.
    """
    with small_tasks(graph.links):
        accounts = materialize(group_identical_neighbours(graph, min_friends))
        representatives = accounts.filter(F.col("id") == F.col("first")).select("id")
        cluster_labels = _similarity_labels(
            UserSimilarityJoin(
                graph, min_friends, min_similarity, people=representatives
            ),
            crowd_size,
        )
        labelled = accounts.join(cluster_labels.toDF("first", "label"), "first", "left")
        clusters = label_groups_by_min_id(
            labelled.select("id", F.coalesce("label", "first").alias("label")), "group"
        )
    duplicates = clusters.toDF("id", "main_account", "accounts").filter(
        F.col("accounts") > 1
    )
    names = profiles.select("id", "name")
    with_names = duplicates.join(names, "id", "left").join(
        names.toDF("main_account", "main_name"), "main_account", "left"
    )
    same_name = F.coalesce(F.col("name") == F.col("main_name"), F.lit(False))
    return with_names.select(
        "id", "name", "main_account", "accounts", same_name.alias("same_name")
    )


def component_labels(graph: FriendGraph, steps_by_id: int = 0) -> DataFrame:
    """Return (id, label), where two users share a label if and only if they are in the same connected component.

    Uses randomised contraction: each iteration draws new ranks and merges every node into the
    lowest-ranked node in its neighbourhood. This shrinks any graph by a constant factor, so even a
    long path takes O(log n) iterations. The first `steps_by_id` iterations rank by id instead, which
    is faster when edges already point to small ids. If `steps_by_id` is positive, each label is the
    smallest id in its component.
    """
    contracted = ScratchTable(graph.spark)
    pairs, label_mappings = graph.pairs, []
    for step in count():
        node = F.col("user_id")
        neighbour = F.col("friend_id")
        rank = F.lit if step < steps_by_id else partial(_random_rank, order=step)
        lower_ranked = F.when(rank(neighbour) < rank(node), neighbour).otherwise(node)
        candidates = mirror_edges(pairs, "low_id", "high_id").select(
            node.alias("id"), lower_ranked.alias("label")
        )
        mapping = materialize(
            candidates.groupBy("id").agg(
                F.min_by("label", rank(F.col("label"))).alias("label")
            )
        )
        label_mappings.append(mapping)
        relabelled = pairs.join(mapping.toDF("low_id", "a"), "low_id").join(
            mapping.toDF("high_id", "b"), "high_id"
        )
        remaining = (
            with_ordered_endpoints(relabelled, "a", "b")
            .select("low_id", "high_id")
            .distinct()
        )
        pairs = contracted.store(remaining, pairs=F.count("*"))
        if not contracted.metrics["pairs"]:
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = materialize(
            resolved.select("id", F.coalesce("final", "label").alias("label"))
        )
    if 0 < steps_by_id <= step:
        return label_groups_by_min_id(labels, "first").select(
            "id", F.col("first").alias("label")
        )
    return labels


def visit_strong_components(access_log: DataFrame) -> DataFrame:
    """Return the strongly connected component of every user in the visit graph, ignoring self-visits.

    Each pass ranks nodes randomly and finds every node's lowest-ranked ancestor and descendant. If
    these are the same node, it identifies the component. Edges whose endpoints differ in either
    value lie on no cycle and are dropped, leaving only small subgraphs for the next pass.
    """
    links = materialize(visit_links(access_log).drop("visits"))
    nodes = edge_endpoints(links, "source", "target").distinct()
    link_table = ScratchTable(access_log.sparkSession)
    resolved_parts = []
    for attempt in count():
        min_ranks = _min_reachable_ranks(links, attempt)
        resolved_parts.append(
            min_ranks.filter(F.col("ancestor") == F.col("descendant")).select(
                "id", "ancestor", F.lit(attempt)
            )
        )
        unresolved_nodes = min_ranks.filter(F.col("ancestor") != F.col("descendant"))
        remaining_links = links.join(
            unresolved_nodes.withColumnRenamed("id", "source"), "source"
        ).join(
            unresolved_nodes.withColumnRenamed("id", "target"),
            ["target", "ancestor", "descendant"],
        )
        links = link_table.store(
            remaining_links.select("source", "target"), links=F.count("*")
        )
        if not link_table.metrics["links"]:
            break
    labels = union_all(part.toDF("id", "root", "attempt") for part in resolved_parts)
    components = label_groups_by_min_id(
        labels.select("id", F.struct("root", "attempt").alias("label")), "component"
    )
    return nodes.join(components, "id", "left").withColumns(
        {
            "component": F.coalesce("component", "id"),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def label_groups_by_min_id(labels: DataFrame, name: str) -> DataFrame:
    """Convert (id, label) to (id, `name`, `name`_size), labelling each group with its smallest id."""
    labels = materialize(labels)
    groups = labels.groupBy("label").agg(
        F.min("id").alias(name), F.count("*").alias(f"{name}_size")
    )
    return labels.join(materialize(groups), "label").drop("label")


def _similarity_labels(
    similarity_join: UserSimilarityJoin, crowd_size: int
) -> DataFrame:
    """Return (id, label) for the similarity graph's components, skipping pairs already connected in a large group."""
    if not similarity_join.has_crowd(crowd_size):
        return component_labels(FriendGraph(similarity_join.pairs()))
    star_graph = FriendGraph(similarity_join.leader_pairs(crowd_size))
    remaining_pairs = similarity_join.pairs(component_labels(star_graph)).select(
        "low_id", "high_id"
    )
    return component_labels(FriendGraph(star_graph.pairs.union(remaining_pairs)))


def _random_rank(node: Column | str, order: int) -> Column:
    """Return a node's random rank, seeded by `order`. The hash is one-to-one on 64-bit ids, so there are no ties."""
    return random_bits(order, "order", node)


def _min_reachable_ranks(links: DataFrame, order: int) -> DataFrame:
    """Return (id, ancestor, descendant): the minimum ranks of each node's ancestors and descendants, itself included."""
    rank_cols = ("ancestor", "descendant")
    bidirectional_links = union_all(
        [
            links.withColumn("forward", F.lit(True)),
            links.toDF("target", "source").withColumn("forward", F.lit(False)),
        ]
    )
    state_table = ScratchTable(links.sparkSession)
    nodes = edge_endpoints(links, "source", "target").distinct()
    state = state_table.store(
        nodes.withColumns(
            {
                **dict.fromkeys(rank_cols, _random_rank("id", order)),
                "changed": F.lit(True),
            }
        )
    )
    with LinkIndex(bidirectional_links) as index:
        for step in count():
            messages = index.follow(state.filter("changed")).select(
                F.col("target").alias("id"),
                F.when(F.col("forward"), F.col("ancestor")).alias("ancestor"),
                F.when(~F.col("forward"), F.col("descendant")).alias("descendant"),
            )
            current = state.select(
                "id",
                *rank_cols,
                *[F.col(rank_col).alias(f"old_{rank_col}") for rank_col in rank_cols],
            )
            pointer_jumps = [
                _jump_pointers(state, rank_col, order)
                for rank_col in rank_cols
                if step >= STEPS_BEFORE_SHORTCUTS
            ]
            candidates = union_all([current, messages, *pointer_jumps])
            min_ranks = candidates.groupBy("id").agg(
                *[F.min(name).alias(name) for name in current.columns[1:]]
            )
            changed = (F.col("ancestor") < F.col("old_ancestor")) | (
                F.col("descendant") < F.col("old_descendant")
            )
            state = state_table.store(
                min_ranks.select("id", *rank_cols, changed.alias("changed")),
                changed=F.count_if("changed"),
            )
            if not state_table.metrics["changed"]:
                return state.drop("changed")


def _jump_pointers(state: DataFrame, rank_col: str, order: int) -> DataFrame:
    """Return a candidate rank for each node: its ancestor's ancestor or its descendant's descendant."""
    rank_lookup = state.select(_random_rank("id", order).alias("relative"), rank_col)
    return (
        state.select("id", F.col(rank_col).alias("relative"))
        .join(rank_lookup, "relative")
        .drop("relative")
    )

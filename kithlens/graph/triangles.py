"""Exact mutual friend and triangle counts, computed without enumerating each user's friend pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.graph.circles import AdjacencyPartition
from kithlens.graph.network import FriendGraph
from kithlens.operators.aggregates import sum_by
from kithlens.operators.edges import edge_endpoints
from kithlens.operators.joins import left_join_default
from kithlens.operators.overlap import HUB_SIZE
from kithlens.operators.packed import (
    ColumnArrays,
    delta_encode,
    pack_arrays,
    group_indices_by_block,
    delta_decode,
    downcast_integers,
    unbundle,
)
from kithlens.operators.skew import HotKeys
from kithlens.storage.scratch import materialize

# Approximate number of friend-of-friend lookups per batch within a task.
LOOKUP_BATCH_SIZE = 1_000_000


def mutual_friends(graph: FriendGraph, with_degrees: bool = False) -> DataFrame:
    """Return each edge's mutual friend count and `overlap`, the Jaccard similarity of its endpoints' other friends.

    `with_degrees` adds `friends_a` and `friends_b`, the degrees of `low_id` and `high_id`.
    """
    schema = "low_id bigint, high_id bigint, mutual_count bigint, friends_a bigint, friends_b bigint"
    pairs = graph.circles.exchange(
        _send_adjacency_lists,
        _count_common_neighbours,
        schema,
        graph.circles.tables("member_friends"),
    )
    overlap = F.try_divide(
        "mutual_count",
        F.col("friends_a") + F.col("friends_b") - 2 - F.col("mutual_count"),
    )
    degree_cols = ["friends_a", "friends_b"] if with_degrees else []
    return pairs.select(
        "low_id", "high_id", "mutual_count", overlap.alias("overlap"), *degree_cols
    )


def clustering_coefficients(graph: FriendGraph) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    triangles = _find_triangles(_orient_by_degree(graph))
    vertex_cols = F.posexplode(F.concat(F.array("tail", "head"), "thirds")).alias(
        "corner", "id"
    )
    vertices = triangles.withColumn("closed", F.size("thirds")).select(
        "closed", vertex_cols
    )
    partial_counts = vertices.select(
        "id",
        F.when(F.col("corner") < 2, F.col("closed")).otherwise(1).alias("triangles"),
    )
    users = left_join_default(
        graph.degrees, sum_by(partial_counts, ["id"]), "id", {"triangles": 0}
    )
    pair_count = F.col("friends") * (F.col("friends") - 1.0) / 2
    return users.withColumn(
        "coefficient", F.coalesce(F.try_divide("triangles", pair_count), F.lit(0.0))
    )


def with_mutual_count(
    pairs: DataFrame,
    graph: FriendGraph,
    a_col: str,
    b_col: str,
    hub_size: int = HUB_SIZE,
) -> DataFrame:
    """Add `mutual_count` for the users in `a_col` and `b_col`, who need not be friends. Rows must be distinct."""
    mutual_count = F.array_size(F.array_intersect("shorter", "longer")).cast("bigint")
    compared = _compare_friend_lists(
        materialize(pairs), graph, a_col, b_col, hub_size, mutual_count
    )
    return compared.withColumnRenamed("common", "mutual_count")


def with_mutual_flag(
    pairs: DataFrame,
    graph: FriendGraph,
    a_col: str,
    b_col: str,
    hub_size: int = HUB_SIZE,
) -> DataFrame:
    """Add `has_mutual` to already materialized `pairs`. Like `with_mutual_count`, but stops at the first match."""
    compared = _compare_friend_lists(
        pairs,
        graph,
        a_col,
        b_col,
        hub_size,
        F.arrays_overlap("shorter", "longer").cast("bigint"),
    )
    return compared.select(*pairs.columns, (F.col("common") > 0).alias("has_mutual"))


def _compare_friend_lists(
    pairs: DataFrame,
    graph: FriendGraph,
    a_col: str,
    b_col: str,
    hub_size: int,
    overlap_expr: Column,
) -> DataFrame:
    """Add `common` by evaluating `overlap_expr` on each pair's `shorter` and `longer` friend lists.

    Only the shorter list is shuffled with the pairs, and hot keys are salted. Lists of more than
    `hub_size` friends are never collected. For those pairs, the lower-degree user's friends are
    joined against the hub's edges, and `common` is the number of matches.
    """
    hot_keys = HotKeys(edge_endpoints(pairs, a_col, b_col))
    pair_degrees = pairs
    for id_col, output_col in ((a_col, "friends_a"), (b_col, "friends_b")):
        pair_degrees = hot_keys.join(
            pair_degrees, graph.degrees.toDF(id_col, output_col), id_col, "left"
        ).fillna(0, [output_col])
    a_has_higher_degree = F.col("friends_a") > F.col("friends_b")
    oriented = materialize(
        pair_degrees.select(
            *pairs.columns,
            F.when(a_has_higher_degree, F.col(b_col))
            .otherwise(F.col(a_col))
            .alias("lesser"),
            F.when(a_has_higher_degree, F.col(a_col))
            .otherwise(F.col(b_col))
            .alias("greater"),
            (F.greatest("friends_a", "friends_b") > hub_size).alias("with_hub"),
        )
    )
    hubs = materialize(graph.degrees.filter(F.col("friends") > hub_size).select("id"))
    non_hub_links = graph.links.join(hubs, "id", "left_anti")
    friend_lists = materialize(
        non_hub_links.repartition("id")
        .groupBy("id")
        .agg(F.collect_list("friend").alias("list"))
    )
    non_hub_pairs = oriented.filter(~F.col("with_hub"))
    for id_col, output_col in (("lesser", "shorter"), ("greater", "longer")):
        non_hub_pairs = hot_keys.join(
            non_hub_pairs, friend_lists.toDF(id_col, output_col), id_col, "left"
        )
    non_hub_overlaps = non_hub_pairs.select(
        *pairs.columns, F.coalesce(overlap_expr, F.lit(0)).alias("common")
    )
    if hubs.isEmpty():
        return non_hub_overlaps

    hub_pairs = oriented.filter("with_hub")
    hub_links = graph.links.join(hubs, "id", "left_semi")
    probe_lists = friend_lists.join(
        materialize(hub_pairs.select(F.col("lesser").alias("id")).distinct()),
        "id",
        "left_semi",
    )
    probe_links = probe_lists.select("id", F.explode("list")).union(hub_links)
    candidates = hot_keys.join(
        hub_pairs, probe_links.toDF("lesser", "third"), "lesser", "left"
    )
    hub_lookup = hub_links.toDF("greater", "third").withColumn("found", F.lit(True))
    hub_overlaps = (
        candidates.join(hub_lookup, ["greater", "third"], "left")
        .groupBy(*pairs.columns)
        .agg(F.count("found"))
    )
    return non_hub_overlaps.union(hub_overlaps)


def _send_adjacency_lists(
    part: AdjacencyPartition, parts: int
) -> Iterator[tuple[int, ColumnArrays]]:
    """Send each adjacency list once to every partition with a higher-degree friend, to avoid shuffling hub lists."""
    owners = part.owners
    member_numbers = part.member_numbers
    sizes = part.friends + 1
    degree_diff = part.member_friends - part.friends[owners]
    starts = sizes.cumsum() - sizes
    out_edges = np.flatnonzero(
        np.where(
            degree_diff == 0,
            member_numbers > owners * parts + part.number,
            degree_diff > 0,
        )
    )
    adjacency = member_numbers[
        np.argsort(owners * (member_numbers.max() + 1) + member_numbers)
    ]
    heads, target_parts = np.divmod(member_numbers[out_edges], parts)
    for target_part, idx in group_indices_by_block(target_parts):
        tails, edge_counts = np.unique(owners[out_edges[idx]], return_counts=True)
        arrays = {
            "sizes": downcast_integers(sizes[tails]),
            "edges": downcast_integers(edge_counts),
            "heads": downcast_integers(heads[idx]),
        }
        yield target_part, pack_arrays(
            tails=part.ids[tails],
            **arrays,
            **delta_encode(adjacency[_span_indices(starts[tails], sizes[tails])]),
        )


def _count_common_neighbours(
    part: AdjacencyPartition, letters: Iterator[pa.Table]
) -> Iterator[ColumnArrays]:
    """Count mutual friends by intersecting each incoming adjacency list with those of its target vertices."""
    stride = part.member_numbers.max() + 1
    local_keys = np.sort(part.owners * stride + part.member_numbers)
    for message in map(unbundle, letters):
        member_numbers = delta_decode(message)
        sizes = message["sizes"].astype(np.int64)
        starts = sizes.cumsum() - sizes
        senders = np.repeat(np.arange(len(sizes)), message["edges"])
        for _, idx in group_indices_by_block(
            sizes[senders].cumsum() // LOOKUP_BATCH_SIZE
        ):
            tails = senders[idx]
            heads = message["heads"][idx].astype(np.int64)
            members = member_numbers[_span_indices(starts[tails], sizes[tails])]
            probe_keys = np.repeat(heads * stride, sizes[tails]) + members
            is_match = (
                local_keys.take(np.searchsorted(local_keys, probe_keys), mode="clip")
                == probe_keys
            ) & (members < stride)
            match_counts = np.add.reduceat(
                is_match, sizes[tails].cumsum() - sizes[tails], dtype=np.int64
            )
            ids = (message["tails"][tails], part.ids[heads])
            degrees = (sizes[tails] - 1, part.friends[heads])
            yield {
                "low_id": np.minimum(*ids),
                "high_id": np.maximum(*ids),
                # Exclude the two endpoints, which appear in both adjacency lists.
                "mutual_count": match_counts - 2,
                "friends_a": np.where(np.less(*ids), *degrees),
                "friends_b": np.where(np.greater(*ids), *degrees),
            }


def _span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges [start, start + length)."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths.cumsum() + lengths, lengths
    )


def _orient_by_degree(graph: FriendGraph) -> DataFrame:
    """Return (tail, head, other_links), directing each edge to its higher-degree endpoint, or the larger id on ties.

    With M edges, this bounds every vertex's out-degree by sqrt(2M), regardless of its original degree.
    """
    low_is_tail = F.col("friends_a") <= F.col("friends_b")
    low, high = F.col("low_id"), F.col("high_id")
    return materialize(
        graph.with_degrees(graph.pairs).select(
            F.when(low_is_tail, low).otherwise(high).alias("tail"),
            F.when(low_is_tail, high).otherwise(low).alias("head"),
            (F.col("friends_a") + F.col("friends_b") - 2).alias("other_links"),
        )
    )


def _find_triangles(edges: DataFrame) -> DataFrame:
    """Return (tail, head, thirds), where `thirds` are the common out-neighbours. Each triangle appears once."""
    out_neighbours = materialize(
        edges.groupBy("tail").agg(F.collect_list("head").alias("heads"))
    )
    joined = edges.join(out_neighbours.toDF("head", "of_head"), "head").join(
        out_neighbours.toDF("tail", "of_tail"), "tail"
    )
    # Use explode to drop edges without a triangle; a row filter would evaluate the intersection twice.
    non_empty_intersection = F.filter(
        F.array(F.array_intersect("of_tail", "of_head")),
        lambda common: F.size(common) > 0,
    )
    return materialize(
        joined.select("tail", "head", F.explode(non_empty_intersection).alias("thirds"))
    )

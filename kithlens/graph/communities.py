"""Louvain community detection on the friendship graph."""

from decimal import Decimal
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.functions.draws import random_uniform
from kithlens.graph.blocks import Block, LinkBlocks
from kithlens.graph.components import label_groups_by_min_id
from kithlens.graph.network import FriendGraph
from kithlens.operators.aggregates import sum_by
from kithlens.operators.packed import ColumnArrays, unpack
from kithlens.storage.scratch import ScratchParts, ScratchTable, materialize

# Fraction of nodes eligible to move per iteration. Moving all of them would make neighbours oscillate.
MOVE_FRACTION = 0.7

# Simultaneous moves can cancel out, so a level ends only after this many consecutive iterations without gain.
MAX_STALLED_ITERATIONS = 2


def friend_communities(
    graph: FriendGraph, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return each user's community, labelled by its smallest id, and its size. The result is deterministic.

    Uses the parallel Louvain method: nodes move to the neighbouring community with the highest
    modularity gain, and communities are then contracted into the nodes of the next level. Iterations
    and levels continue until the relative modularity gain no longer exceeds `tolerance`, and
    the best assignment seen is returned.
    """
    ends = 2 * graph.pairs.count()
    links = graph.links.toDF("source", "target").withColumn(
        "weight", F.lit(1).cast("bigint")
    )
    nodes = graph.degrees.toDF("id", "volume")
    assignments = graph.degrees.select("id", F.col("id").alias("label"))
    if not ends:
        return label_groups_by_min_id(assignments, "community")

    best_modularity = -1.0
    for level in count():
        labelled_nodes = _move_nodes(nodes, links, ends, tolerance, seed + level)
        labelled_links = links.join(
            labelled_nodes.select("id", "label").toDF("source", "a"), "source"
        ).join(labelled_nodes.select("id", "label").toDF("target", "b"), "target")
        link_table = ScratchTable(graph.spark)
        node_table = ScratchTable(graph.spark)
        links = link_table.store(
            sum_by(labelled_links.select("a", "b", "weight"), ["a", "b"]).toDF(
                "source", "target", "weight"
            ),
            inside=F.sum(
                F.when(F.col("source") == F.col("target"), F.col("weight")).otherwise(0)
            ),
        )
        nodes = node_table.store(
            sum_by(labelled_nodes.select("label", "volume"), ["label"]).toDF(
                "id", "volume"
            ),
            squares=_sum_of_squares("volume"),
        )
        modularity = _modularity(
            link_table.metrics["inside"], node_table.metrics["squares"], ends
        )
        if modularity > best_modularity:
            relabelled = assignments.toDF("member", "id").join(labelled_nodes, "id")
            assignments = materialize(
                relabelled.select(F.col("member").alias("id"), "label")
            )
        if modularity <= best_modularity + tolerance * abs(best_modularity):
            return label_groups_by_min_id(assignments, "community")
        best_modularity = modularity


def _move_nodes(
    nodes: DataFrame, links: DataFrame, ends: int, tolerance: float, seed: int
) -> DataFrame:
    """Run the local moving phase from singleton communities and return the best (id, volume, label) assignment.

    A node's volume is its weighted degree, and `ends` is the total volume (twice the edge count).
    """
    states = ScratchParts(nodes.sparkSession)
    volume_table = ScratchTable(nodes.sparkSession)
    is_self_loop = F.col("source") == F.col("target")
    self_loop_weight = links.filter(is_self_loop).agg(F.sum("weight")).first()[0] or 0
    state = best_state = nodes.withColumn("label", F.col("id"))
    best_modularity, stalled_iterations = -1.0, 0
    with LinkBlocks(links.filter(~is_self_loop), nodes) as blocks:
        for step in count():
            community_volumes = state.groupBy("label").agg(
                F.sum("volume").alias("total")
            )
            with_volumes = state.join(
                volume_table.store(community_volumes, squares=_sum_of_squares("total")),
                "label",
            )
            can_move = (
                random_uniform(seed, f"move {step}", "id") < MOVE_FRACTION
            ).alias("moving")
            packed = blocks.pack(
                with_volumes.select("id", "label", "total", can_move), "state"
            )
            assignments = blocks.update(
                partial(_choose_best_communities, ends=ends),
                packed,
                blocks.send(_community_messages, packed),
            )
            assignments = unpack(
                assignments,
                "chosen",
                "id bigint, volume bigint, label bigint, inside bigint",
            )
            # A node's current community is always a candidate, so this pass also measures the state before the move.
            next_state = states.add(assignments, inside=F.sum("inside")).drop("inside")
            modularity = _modularity(
                self_loop_weight + states.metrics["inside"],
                volume_table.metrics["squares"],
                ends,
            )
            stalled_iterations = (
                0
                if modularity > best_modularity + tolerance * abs(best_modularity)
                else stalled_iterations + 1
            )
            if modularity > best_modularity:
                best_modularity, best_state = modularity, state
            if stalled_iterations == MAX_STALLED_ITERATIONS:
                return best_state
            state = next_state


def _community_messages(block: Block) -> ColumnArrays:
    """Return each node's community label and that community's total volume."""
    return {name: block.column("state", name) for name in ("label", "total")}


def _choose_best_communities(block: Block, ends: int) -> dict[str, ColumnArrays]:
    """Assign each eligible node to the community with the highest modularity gain.

    Ties prefer the current community, then the larger label. `inside` is the node's edge weight to
    its community before the move.
    """
    current = _community_messages(block)
    volume = block.column("nodes", "volume")
    num_nodes = len(block.ids)
    labels, codes = np.unique(
        np.append(current["label"], block.column("inbox", "label")), return_inverse=True
    )
    community_volumes = np.zeros(len(labels), np.int64)
    community_volumes[codes] = np.append(
        current["total"], block.column("inbox", "total")
    )

    current_keys = np.arange(num_nodes) * len(labels) + codes[:num_nodes]
    neighbour_keys = block.targets.astype(np.int64) * len(labels) + block.per_link(
        codes[num_nodes:]
    )
    candidates, candidate_indices = np.unique(
        np.append(current_keys, neighbour_keys), return_inverse=True
    )
    weight = np.bincount(
        candidate_indices[num_nodes:], block.column("links", "weight"), len(candidates)
    )
    node, code = np.divmod(candidates, len(labels))
    is_current = code == codes[node]
    starts = node.searchsorted(np.arange(num_nodes))

    gain = weight - volume[node] * (
        (community_volumes[code] - is_current * volume[node]) / ends
    )
    is_best = gain == np.maximum.reduceat(gain, starts)[node]
    should_move = block.column("state", "moving") & ~is_best[is_current]
    label = np.where(
        should_move,
        labels[np.maximum.reduceat(code * is_best, starts)],
        current["label"],
    )
    return {
        "chosen": {
            "id": block.ids,
            "volume": volume,
            "label": label,
            "inside": weight[is_current].astype(np.int64),
        }
    }


def _sum_of_squares(name: str) -> Column:
    return F.sum(F.col(name).cast("decimal(18, 0)") * F.col(name))


def _modularity(inside: int, squares: Decimal, ends: int) -> float:
    return inside / ends - int(squares) / ends**2

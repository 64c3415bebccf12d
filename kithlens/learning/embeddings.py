"""Low-dimensional user embeddings from random projections of the friendship graph."""

from collections.abc import Callable, Sequence
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kithlens.functions.draws import derive_hash_seeds, uniform_from_ids
from kithlens.graph.circles import AdjacencyPartition
from kithlens.graph.network import FriendGraph


def embed_users(
    graph: FriendGraph, dimensions: int = 32, steps: int = 3, seed: int = 0
) -> DataFrame:
    """Compute a unit-length `embedding` for each user with at least one friend, placing friends close together.

    Random vectors are averaged over each closed neighbourhood `steps` times, so densely connected users
    converge on one direction. High-degree friends get less weight. The last dimension is constant before
    normalisation: a hub, whose neighbourhood averages to near zero, aligns with it and is fairly close to all users.
    """
    axes = derive_hash_seeds(
        graph.spark, seed, [f"axis_{i}" for i in range(dimensions - 1)]
    )
    adjacency = graph.circles
    sums, tables = partial(_initial_projection, axes=axes), [
        adjacency.tables("members", "member_friends")
    ]
    for _ in range(steps - 1):
        pooled = adjacency.pool(
            partial(_weighted_directions, sums=sums), 8 * len(axes), np.add, *tables
        )
        sums, tables = attrgetter("pooled"), [
            pooled,
            adjacency.tables("member_friends"),
        ]

    def build_embeddings(part: AdjacencyPartition) -> dict:
        if steps > 0:
            means = (
                sums(part)
                / np.bincount(part.owners, 1 / np.sqrt(part.member_friends))[:, None]
            )
        else:
            means = np.column_stack(
                [uniform_from_ids(part.ids, axis) - 0.5 for axis in axes]
            )
        vectors = _l2_normalise(np.pad(means, ((0, 0), (0, 1)), constant_values=1))
        offsets = pa.array(range(0, vectors.size + 1, dimensions), pa.int32())
        return {
            "id": part.ids,
            "embedding": pa.ListArray.from_arrays(offsets, vectors.ravel()),
        }

    return adjacency.rows(
        build_embeddings, "id bigint, embedding array<double>", *tables
    )


def _initial_projection(part: AdjacencyPartition, axes: Sequence[int]) -> np.ndarray:
    """Return the weighted sum of random unit vectors over each closed neighbourhood.

    The vectors are derived from user ids, so they do not need to be shuffled.
    """
    members, inverse_idx = np.unique(part.members, return_inverse=True)
    norms = np.sqrt(sum((uniform_from_ids(members, axis) - 0.5) ** 2 for axis in axes))
    owners = part.owners
    scale = 1 / np.sqrt(part.member_friends) / norms[inverse_idx]
    return np.column_stack(
        [
            np.bincount(
                owners, (uniform_from_ids(members, axis) - 0.5)[inverse_idx] * scale
            )
            for axis in axes
        ]
    )


def _weighted_directions(
    part: AdjacencyPartition, sums: Callable[[AdjacencyPartition], np.ndarray]
) -> np.ndarray:
    return _l2_normalise(sums(part)) / np.sqrt(part.friends)[:, None]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

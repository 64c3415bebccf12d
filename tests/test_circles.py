"""Tests for aggregation over neighbourhoods in the friend graph."""

from itertools import combinations

import numpy as np
import pytest

from kithlens.functions.draws import random_uniform
from kithlens.graph import circles
from kithlens.learning.embeddings import embed_users
from kithlens.operators.packed import block_id_column, compute_block_ids
from kithlens.sources.tables import create_local_dataframe
from tests.support import (
    build_adjacency_sets,
    make_friend_graph,
    random_pairs,
    shuffle_totals,
)


def test_block_ids_match_between_spark_and_numpy(spark):
    ids = [0, 1, -1, 2**40, 2**63 - 1, -(2**63)]
    actual = (
        create_local_dataframe(spark, [(value,) for value in ids], "id bigint")
        .select(block_id_column("id", 1000))
        .collect()
    )
    assert [block for (block,) in actual] == compute_block_ids(
        np.array(ids), 1000
    ).tolist()


@pytest.mark.parametrize(("dimensions", "steps"), [(32, 3), (3, 2), (4, 1), (4, 0)])
def test_embeddings_match_neighbourhood_means_without_per_edge_shuffle(
    spark, monkeypatch, dimensions, steps
):
    monkeypatch.setattr(circles, "PART_LINKS", 500)
    monkeypatch.setattr(circles, "MAX_TILE_BYTES", 20_000)
    pairs = (
        random_pairs(0, 300, 1000)
        + list(combinations(range(40), 2))
        + [(0, -spoke << 40) for spoke in range(500)]
    )
    graph = make_friend_graph(spark, pairs)
    friends = build_adjacency_sets(pairs)
    initial_df = graph.degrees.select(
        "id",
        *[random_uniform(5, f"axis_{i}", "id") - 0.5 for i in range(dimensions - 1)],
    )
    vectors = {user: np.array(values) for user, *values in initial_df.collect()}

    def compute_weighted_mean(neighbourhood):
        unit_vectors = [
            vectors[member] / np.linalg.norm(vectors[member])
            for member in neighbourhood
        ]
        return np.average(
            unit_vectors,
            axis=0,
            weights=[len(friends[member]) ** -0.5 for member in neighbourhood],
        )

    for _ in range(steps):
        vectors = {
            user: compute_weighted_mean([user, *friends[user]]) for user in friends
        }
    with shuffle_totals(spark) as metrics:
        actual = dict(embed_users(graph, dimensions, steps, seed=5).collect())
    assert actual.keys() == friends.keys()
    for user, vector in vectors.items():
        assert actual[user] == pytest.approx(
            np.append(vector, 1) / np.sqrt(vector @ vector + 1), abs=1e-12
        )
    assert metrics["rows"] < len(friends)

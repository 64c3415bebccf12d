"""Compare iterative graph jobs with brute force on graphs with self-loops, duplicates, nulls and long paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from kithlens.graph import (
    circles,
    communities,
    components,
    cores,
    influence,
    neighbours,
    paths,
    spread,
    triangles,
)
from kithlens.model import LIKED
from kithlens.sources.tables import create_local_dataframe
from kithlens.storage.scratch import ScratchParts
from tests.support import (
    to_multiset,
    build_adjacency_sets,
    make_friend_graph,
    make_access_log,
    random_pairs,
    shuffle_totals,
    run_concurrently,
    table,
)


def count_shortest_paths(adjacency, source):
    """Run BFS from `source` and return each reachable node's distance and number of shortest paths."""
    distances = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return distances, path_counts


def generate_planted_communities(seed, circles, size):
    """Generate dense communities with sparse edges between them and one hub connected to a third of all users."""
    rng = random.Random(seed)
    num_users = circles * size
    intra_edges = [
        (a, b)
        for a, b in combinations(range(num_users), 2)
        if a // size == b // size and rng.random() < 0.6
    ]
    return (
        intra_edges
        + random_pairs(seed, num_users, num_users)
        + [(0, other) for other in range(0, num_users, 3)]
    )


def modularity(friends, labels):
    total_degree = sum(map(len, friends.values()))
    volumes = Counter()
    for user, adjacent in friends.items():
        volumes[labels[user]] += len(adjacent)
    internal_degree = sum(
        labels[user] == labels[other]
        for user, adjacent in friends.items()
        for other in adjacent
    )
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def test_connected_components_handle_long_paths(spark):
    path = random.Random(0).sample(range(1000, 5000), 600)
    pairs = list(zip(path, path[1:])) + random_pairs(0, 60, 35)
    friends = build_adjacency_sets(pairs)
    groups = {user: count_shortest_paths(friends, user)[0] for user in [*friends, -5]}
    profiles = table(
        spark, "profiles", [(user, None, None, None, None) for user in (-5, path[9])]
    )
    actual = components.friend_components(make_friend_graph(spark, pairs), profiles)
    assert to_multiset(actual) == to_multiset(
        (user, min(group), len(group)) for user, group in groups.items()
    )


def test_strong_components_match_mutual_reachability(spark):
    ring = [(100 + i, 100 + (i + 1) % 30) for i in range(30)]
    chained_two_cycles = [
        edge
        for i in range(200, 210, 2)
        for edge in ((i, i + 1), (i + 1, i), (i + 1, i + 2))
    ]
    pairs = random_pairs(3, 25, 45) + ring + chained_two_cycles + [(0, 100), (100, 200)]
    adjacency = defaultdict(set)
    for a, b in pairs:
        if None not in (a, b):
            adjacency[a].add(b)
    reachable = {
        node: count_shortest_paths(adjacency, node)[0]
        for node in build_adjacency_sets(pairs)
    }
    groups = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    actual = components.visit_strong_components(make_access_log(spark, pairs))
    assert to_multiset(actual) == to_multiset(
        (node, min(group), len(group)) for node, group in groups.items()
    )


def test_influence_solves_the_pagerank_equations(spark):
    rank_sink = [(0, 50), (50, 51), (51, 50)]
    dangling_edges = [(1, 60), (1, 60), (2, 61)]
    pairs = random_pairs(5, 12, 60) + rank_sink + dangling_edges
    ids = sorted(build_adjacency_sets(pairs))
    visits = np.zeros((len(ids), len(ids)))
    for a, b in pairs:
        if None not in (a, b) and a != b:
            visits[ids.index(b), ids.index(a)] += 1
    visits[:, visits.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(ids)) - 0.85 * visits / visits.sum(axis=0),
        np.full(len(ids), 0.15 / len(ids)),
    )
    actual = dict(influence.page_influence(make_access_log(spark, pairs)).collect())
    assert actual == pytest.approx(dict(zip(ids, scores)), rel=1e-7)


def test_linking_large_groups_via_representative_finds_all_duplicate_accounts(
    spark, village
):
    rng = random.Random(3)
    pools = [range(8), range(5, 15), range(12, 28), range(30, 60)]
    pairs = [
        (friend, account)
        for account in range(100, 200)
        for friend in rng.sample(pools[account % 4], 6)
    ]
    friends = {
        user: adjacent
        for user, adjacent in build_adjacency_sets(pairs).items()
        if len(adjacent) >= 5
    }
    groups = {user: {user} for user in friends}
    for a, b in combinations(friends, 2):
        if 2 * len(friends[a] & friends[b]) >= len(friends[a] | friends[b]):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (user, min(group), len(group))
        for user, group in groups.items()
        if len(group) > 1
    ]
    actual = components.duplicate_accounts(
        make_friend_graph(spark, pairs), village.profiles, crowd_size=4
    )
    assert to_multiset(actual.select("id", "main_account", "accounts")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("max_level_links", [0, 60, cores.MAX_LEVEL_LINKS])
def test_core_numbers_match_peeling(spark, max_level_links):
    pairs = (
        random_pairs(7, 40, 130)
        + list(combinations(range(35, 44), 2))
        + [(i, i + 1) for i in range(43, 49)]
    )
    friends = build_adjacency_sets(pairs)
    remaining = set(friends)
    core_number = 0
    expected = []
    while remaining:
        user = min(remaining, key=lambda candidate: len(friends[candidate] & remaining))
        core_number = max(core_number, len(friends[user] & remaining))
        expected.append((user, len(friends[user]), core_number))
        remaining.remove(user)
    assert to_multiset(
        cores.friend_core_numbers(make_friend_graph(spark, pairs), max_level_links)
    ) == to_multiset(expected)


def test_degrees_of_separation_from_given_source(spark):
    graph = make_friend_graph(spark, [(1, 3), (1, 2), (2, 4), (3, 4), (4, 5), (8, 9)])
    reachable = [(5, 0, None), (4, 1, 5), (2, 2, 4), (3, 2, 4), (1, 3, 2)]
    assert to_multiset(paths.degrees_of_separation(graph, source=5)) == to_multiset(
        [*reachable, (8, None, None), (9, None, None)]
    )


def test_broker_scores_are_exact_including_small_disconnected_component(spark):
    pairs = generate_planted_communities(2, circles=6, size=10) + [
        (100, 101),
        (101, 102),
    ]
    friends = build_adjacency_sets(pairs)
    expected = dict.fromkeys(friends, 0)
    for a, b in combinations(friends, 2):
        if count_shortest_paths(friends, a)[0].get(b) == 2:
            for user in friends[a] & friends[b]:
                expected[user] += 1
    rows = (
        paths.friendship_brokers(make_friend_graph(spark, pairs))
        .orderBy("broker_rank")
        .collect()
    )
    assert [(row.id, row.chains) for row in rows] == sorted(
        expected.items(), key=lambda entry: (-entry[1], entry[0])
    )
    assert [row.broker_rank for row in rows] == list(range(1, len(friends) + 1))
    assert [(row.chains, row.open_share) for row in rows if row.id == 101] == [(1, 1.0)]


def test_later_core_iterations_write_only_affected_users(spark, monkeypatch):
    written_counts, updated_counts = [], []

    class ScratchPartsSpy(ScratchParts):
        def add(self, df, /, **metrics):
            part = super().add(df, **metrics)
            if metrics:
                written_counts.append(
                    part.filter("own = 0 OR n != 0").select("id").distinct().count()
                )
                updated_counts.append(
                    part.filter("own != 0").select("id").distinct().count()
                )
            return part

    monkeypatch.setattr(cores, "ScratchParts", ScratchPartsSpy)
    monkeypatch.setattr(cores, "STEPS_PER_FOLD", 3)
    pairs = list(combinations(range(30), 2)) + [(i, i + 1) for i in range(29, 37)]
    incremental_df = cores.friend_core_numbers(
        make_friend_graph(spark, pairs), max_level_links=0
    )
    actual = {row.id: row.core_number for row in incremental_df.collect()}
    assert actual == {user: 29 if user < 30 else 1 for user in range(38)}
    assert (
        len(written_counts) > 6
        and max(written_counts[2:]) <= 2
        and max(updated_counts[2:]) == 1
    )

    written_counts.clear()
    assert to_multiset(
        cores.friend_core_numbers(make_friend_graph(spark, pairs))
    ) == to_multiset(incremental_df)
    assert len(written_counts) == 2


def test_cascades_have_no_depth_limit(spark):
    log = table(spark, "access_log", [(i, i, 9, LIKED, 1000 - i) for i in range(70)])
    cascade = spread.like_cascades(
        make_friend_graph(spark, [(i, i + 1) for i in range(69)]), log
    )
    assert to_multiset(
        cascade.select("by_who", "root_id", "depth", "cascade_size")
    ) == to_multiset((i, 0, i, 70) for i in range(70))


def test_community_moves_stop_only_when_modularity_stops_improving(spark, monkeypatch):
    scores, original = [], communities._modularity
    monkeypatch.setattr(
        communities,
        "_modularity",
        lambda *args: scores.append(original(*args)) or scores[-1],
    )
    pairs = generate_planted_communities(1, circles=5, size=12)
    graph = make_friend_graph(spark, pairs)
    edges = graph.links.selectExpr("id AS source", "friend AS target", "1L AS weight")
    assignments = communities._move_nodes(
        graph.degrees.toDF("id", "volume"), edges, edges.count(), tolerance=0, seed=0
    )
    assert (
        scores.index(max(scores))
        == len(scores) - 1 - communities.MAX_STALLED_ITERATIONS
    )
    assert modularity(
        build_adjacency_sets(pairs),
        {row.id: row.label for row in assignments.collect()},
    ) == pytest.approx(max(scores))


def test_planted_communities_are_recovered_deterministically(spark):
    pairs = generate_planted_communities(4, circles=10, size=15) + [
        (900, 901),
        (930, 931),
        (931, 932),
    ]
    friends = build_adjacency_sets(pairs)
    futures = run_concurrently(
        {
            "as listed": lambda: communities.friend_communities(
                make_friend_graph(spark, pairs)
            ).collect(),
            "reversed": lambda: communities.friend_communities(
                make_friend_graph(spark, pairs[::-1])
            ).collect(),
        }
    )
    rows = futures["as listed"].result()
    assert to_multiset(rows) == to_multiset(futures["reversed"].result())
    labels = {row.id: row.community for row in rows}
    assert modularity(friends, labels) >= 0.95 * modularity(
        friends, {user: user // 15 for user in friends}
    )
    assert labels[900] == labels[901]
    for row in rows:
        members = [user for user in friends if labels[user] == row.community]
        assert (row.community, row.community_size) == (min(members), len(members))
        assert row.community in count_shortest_paths(friends, row.id)[0]


def test_mutual_counts_are_exact_with_and_without_hubs(spark):
    pairs = random_pairs(8, 30, 90) + [
        (hub, other) for hub in (0, 1) for other in range(25)
    ]
    friends = build_adjacency_sets(pairs)
    query_pairs = list(combinations([*range(12), 999], 2))
    query_df = create_local_dataframe(spark, query_pairs, "a bigint, b bigint")
    actual = triangles.with_mutual_count(
        query_df, make_friend_graph(spark, pairs), "a", "b", hub_size=8
    )
    assert to_multiset(actual) == to_multiset(
        (a, b, len(friends[a] & friends.get(b, set()))) for a, b in query_pairs
    )


@pytest.mark.parametrize("threshold", [0.3, 1.0])
def test_similar_users_match_brute_force_jaccard(spark, threshold):
    pairs = generate_planted_communities(6, circles=4, size=12)
    pairs += [(500, friend) for friend in build_adjacency_sets(pairs)[0]]
    friends = {
        user: adjacent
        for user, adjacent in build_adjacency_sets(pairs).items()
        if len(adjacent) >= 5
    }
    similarities = [
        (a, b, len(friends[a] & friends[b]) / len(friends[a] | friends[b]))
        for a, b in combinations(sorted(friends), 2)
    ]
    actual = to_multiset(
        neighbours.similar_users(
            make_friend_graph(spark, pairs), 5, threshold, hub_size=6
        )
    )
    assert actual == to_multiset(row for row in similarities if row[2] >= threshold)
    assert (0, 500, 1.0) in actual


def test_graph_without_valid_edges_returns_no_rows(spark):
    graph = make_friend_graph(spark, [(1, 1), (None, 2)])
    log = make_access_log(spark, [(1, 1), (None, 2)])
    for job in (
        cores.friend_core_numbers,
        communities.friend_communities,
        paths.friendship_brokers,
    ):
        assert job(graph).collect() == []
    for job in (influence.page_influence, components.visit_strong_components):
        assert job(log).collect() == []


def test_mutual_friends_avoid_per_pair_and_per_triangle_shuffle(spark, monkeypatch):
    monkeypatch.setattr(circles, "PART_LINKS", 1000)
    pairs = (
        random_pairs(0, 150, 3000)
        + [(hub, -spoke << 40) for hub in (0, 1) for spoke in range(200)]
        + [(900, 901)]
    )
    graph = make_friend_graph(spark, pairs)
    friends = build_adjacency_sets(pairs)
    edge_neighbours = [(a, b, friends[a], friends[b]) for a, b in graph.pairs.collect()]
    with shuffle_totals(spark) as metrics:
        assert to_multiset(
            triangles.mutual_friends(graph).drop("overlap")
        ) == to_multiset((a, b, len(x & y)) for a, b, x, y in edge_neighbours)
    assert metrics["rows"] < len(edge_neighbours) / 4
    degrees_df = triangles.mutual_friends(graph, with_degrees=True).drop(
        "mutual_count", "overlap"
    )
    assert to_multiset(degrees_df) == to_multiset(
        (a, b, len(x), len(y)) for a, b, x, y in edge_neighbours
    )

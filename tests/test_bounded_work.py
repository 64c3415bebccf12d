"""Tests that jobs bound their broadcast, shuffle and task sizes while still producing exact results."""

import random
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kithlens import session
from kithlens.graph import blocks, communities, cores, influence, neighbours, spread
from kithlens.learning import recommendations, ties
from kithlens.model import LIKED
from kithlens.operators import overlap
from kithlens.plans import activity, pages, privacy, quality, report_jobs
from kithlens.storage import scratch
from tests.support import (
    to_multiset,
    configured,
    get_executed_plan,
    build_adjacency_sets,
    make_friend_graph,
    make_access_log,
    random_pairs,
    shuffle_totals,
    table,
)


def test_only_top_ranked_pages_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "RANKS_PER_PIECE", 50)
    visitors = scratch.materialize(spark.range(3, numPartitions=1).toDF("by_who"))
    ranking = scratch.materialize(
        spark.range(1, 5000).selectExpr("id AS rank", "-id AS what_page")
    )
    top_pages = recommendations._top_ranked_pages(
        visitors, ranking, "rank", 20 + 60 * F.col("by_who")
    )
    assert "BuildLeft" not in get_executed_plan(top_pages)
    assert to_multiset(top_pages) == to_multiset(
        (visitor, -rank) for visitor in range(3) for rank in range(1, 21 + 60 * visitor)
    )


@pytest.fixture
def three_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "MIN_BLOCK_LINKS", 1)
    monkeypatch.setattr(blocks, "USUAL_BLOCKS", 3)


@pytest.mark.parametrize("sweeps", [2, 20])
def test_core_number_sweeps_converge_or_fall_back_to_change_log(
    spark, monkeypatch, three_blocks, sweeps
):
    logs = []
    monkeypatch.setattr(
        cores,
        "ScratchParts",
        lambda spark: logs.append(scratch.ScratchParts(spark)) or logs[-1],
    )
    monkeypatch.setattr(cores, "MIN_SWEPT_PAIRS", 1)
    monkeypatch.setattr(cores, "MAX_SWEEPS", sweeps)
    pairs = list(combinations(range(8), 2)) + [(i, i + 1) for i in range(7, 200)]
    actual = cores.friend_core_numbers(make_friend_graph(spark, pairs))
    friends = build_adjacency_sets(pairs)
    assert to_multiset(actual) == to_multiset(
        (user, len(friends[user]), 7 if user < 8 else 1) for user in friends
    )
    assert bool(logs) == (sweeps == 2)


def count_shuffled_rows(df):
    """Execute `df` and return the total number of shuffle records written."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name in ("ResultQueryStage", "ShuffleQueryStage", "BroadcastQueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def test_friend_candidates_avoid_per_pair_shuffle(spark, village):
    graph = make_friend_graph(spark, [(0, user) for user in range(100, 400)])
    candidates = ties.friend_candidates(graph, village.profiles, 1)
    assert count_shuffled_rows(candidates) < 5000
    assert to_multiset(candidates) == to_multiset(
        (user, 101 if user == 100 else 100, 1) for user in range(100, 400)
    )


def test_friend_candidates_include_match_features(spark, village):
    graph = make_friend_graph(
        spark, [(0, user) for user in range(1, 12)] + [(20, 1), (20, 2)]
    )
    actual = ties.friend_candidates(
        graph, village.profiles, 1, hub_size=5, likenesses=True
    )
    actual = scratch.materialize(actual)
    expected = ties.with_match_features(
        actual.drop(*ties.MATCH_FEATURES), village.profiles, "user_id", "candidate_id"
    )
    assert to_multiset(actual) == to_multiset(expected)
    assert (1, 3, 1, True, True, True) in to_multiset(actual) and (
        2,
        10,
        1,
        False,
        True,
        False,
    ) in to_multiset(actual)


@pytest.fixture
def shuffles(monkeypatch):
    """Record `count_shuffled_rows` for each DataFrame materialized during the test."""
    counts, write = [], scratch._write
    monkeypatch.setattr(
        scratch,
        "_write",
        lambda df, *args: counts.append(count_shuffled_rows(df)) or write(df, *args),
    )
    return counts


def test_influence_iterations_shuffle_per_block_not_per_user(
    spark, three_blocks, shuffles
):
    actual = dict(
        influence.page_influence(
            make_access_log(spark, [(i, i + 500) for i in range(500)])
        ).collect()
    )
    assert actual == pytest.approx(
        {i: (1 if i < 500 else 1.85) / (500 * 2.85) for i in range(1000)}, rel=1e-9
    )
    assert sorted(shuffles)[len(shuffles) // 2] < 100


def test_feeds_are_exact_without_shuffling_every_candidate(
    spark, monkeypatch, shuffles
):
    monkeypatch.setattr(spread, "HUB_SIZE", 40)
    rng = random.Random(0)
    pairs = list(combinations(range(40), 2)) + [(0, 40), (0, 41)]
    friends = build_adjacency_sets(pairs)
    liked_pages = {
        actor: rng.sample(range(600), 150 if actor == 1 else 14) for actor in friends
    }
    likes = [
        (actor, page, rng.randrange(50))
        for actor in liked_pages
        for page in liked_pages[actor]
    ]
    expected = []
    for user in friends:
        likes_by_page = defaultdict(list)
        for actor, page, time in likes:
            if actor in friends[user] and page != user:
                likes_by_page[page].append((time, actor))
        feed = sorted(
            (min(events)[0], page, min(events)[1], len(events))
            for page, events in likes_by_page.items()
        )[:10]
        expected += [
            (user, rank, page, actor, time, n)
            for rank, (time, page, actor, n) in enumerate(feed, 1)
        ]
    log = table(
        spark,
        "access_log",
        [(i, actor, page, LIKED, time) for i, (actor, page, time) in enumerate(likes)],
    )
    assert to_multiset(
        spread.friend_activity_feed(make_friend_graph(spark, pairs), log)
    ) == to_multiset(expected)
    assert max(shuffles) < 6000


def test_only_large_archives_use_distributed_row_numbering(
    village, monkeypatch, tmp_path
):
    captured_dfs, original = [], privacy.number_within
    monkeypatch.setattr(
        privacy,
        "number_within",
        lambda df, *args: captured_dfs.append(df) or original(df, *args),
    )
    archives = privacy.export_user_archives(village, str(tmp_path / "out"), part_size=2)
    assert {row.id for df in captured_dfs for row in df.collect()} == {1}
    actual = {
        (row.id, row.part_no): row.friend_ids
        for row in archives.filter("id IN (1, 2, 10)").collect()
    }
    assert actual == {(1, 1): [2, 3], (1, 2): [4], (2, 1): [1, 3], (10, 1): []}


def test_friend_suggestions_avoid_per_pair_shuffle(spark):
    graph = make_friend_graph(
        spark, [(hub, user) for hub in (0, 1) for user in range(2, 302)]
    )
    suggestions = neighbours.friend_suggestions(graph, k=1)
    assert count_shuffled_rows(suggestions) < 10_000
    expected = [(user, 1, 3 if user == 2 else 2, 2) for user in range(2, 302)]
    assert to_multiset(suggestions) == to_multiset(
        [(0, 1, 1, 300), (1, 1, 0, 300), *expected]
    )


@pytest.fixture
def in_small_tasks(spark, monkeypatch):
    """Return a check that a job materializes with one partition per row and small splits, then restores the config."""
    keys = [
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.files.maxPartitionBytes",
    ]
    observed, write = set(), scratch._write

    def get_settings():
        return tuple(spark.conf.get(key, None) for key in keys)

    def assert_uses_small_tasks(job, rows):
        with configured(spark, dict(zip(keys, ["2", "1g"]))):
            job()
            assert observed == {(str(rows), str(16 * 2**20))}
            assert get_settings() == ("2", "1g")

    monkeypatch.setattr(session, "SMALL_TASK_ROWS", 1)
    monkeypatch.setattr(
        scratch, "_write", lambda *args: observed.add(get_settings()) or write(*args)
    )
    return assert_uses_small_tasks


def test_next_pages_partitions_scale_with_visit_count(village, in_small_tasks):
    in_small_tasks(lambda: pages.next_pages(village.access_log), rows=8)


def test_co_visited_pages_expand_pairs_only_for_hot_pages(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BATCHES_PER_TASK", 1)
    monkeypatch.setattr(overlap, "MEETINGS_PER_TASK", 15_000)
    rng = random.Random(0)
    page_visitors = defaultdict(set)
    visits = [
        (user, page << 40)
        for user in range(20)
        for page in [500, 501, *rng.sample(range(-150, 150), 70)]
    ]
    for user, page in visits:
        page_visitors[page].add(user)
    expected = []
    for page, visitors in page_visitors.items():
        ranked = sorted(
            (-len(visitors & page_visitors[other]), other)
            for other in page_visitors
            if other != page
        )[:10]
        expected += [
            (page, rank, other, -n)
            for rank, (n, other) in enumerate(ranked, 1)
            if -n >= 3
        ]
    actual = pages.co_visited_pages(make_access_log(spark, visits))
    assert count_shuffled_rows(actual) < 15_000
    assert to_multiset(actual) == to_multiset(expected)


def test_community_moves_avoid_per_edge_shuffle(spark, three_blocks, shuffles):
    edges = spark.range(80).toDF("source").crossJoin(spark.range(80).toDF("target"))
    edges = edges.filter("source != target AND source % 2 = target % 2").selectExpr(
        "*", "1L AS weight"
    )
    nodes = spark.range(80).selectExpr("id", "39L AS volume")
    assignments = communities._move_nodes(
        nodes, edges, 80 * 39, tolerance=0.01, seed=0
    ).collect()
    assert len({row.label for row in assignments}) == 2 and all(
        row.label % 2 == row.id % 2 for row in assignments
    )
    assert max(shuffles) < 1000


def test_activity_cube_partitions_scale_with_visit_count(village, in_small_tasks):
    in_small_tasks(
        lambda: activity.activity_cube(village.profiles, village.access_log), rows=8
    )


def test_sorted_report_partitions_scale_with_line_count(
    spark, village, in_small_tasks, tmp_path
):
    for name, df in village._asdict().items():
        (tmp_path / name).write_text(
            "".join(",".join(map(str, row)) + "\n" for row in df.collect())
        )
    paths = [str(tmp_path / name) for name in (*village._fields, "out")]
    in_small_tasks(lambda: report_jobs.write_sorted_reports(spark, *paths), rows=13)


def test_audit_partitions_scale_with_row_count(village, in_small_tasks):
    lookup_tables = village.profiles.select("nationality"), village.profiles.selectExpr(
        "hobby AS hobby_name"
    )
    in_small_tasks(lambda: quality.table_audit(*village, *lookup_tables), rows=13)


def test_pseudonymized_release_uses_zstd_and_has_exact_activity_counts(
    village, tmp_path
):
    # The secret is a dummy value for this test.
    released = privacy.pseudonymize_network(
        village, str(tmp_path / "release"), "only-a-test"
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert to_multiset(privacy.count_released_activity(released)) == to_multiset(
        privacy.activity_counts(released)
    )


def test_similar_users_partitions_scale_with_friendship_count(spark, in_small_tasks):
    graph = make_friend_graph(spark, [])
    graph.pairs = spark.range(1, 6).selectExpr("0L AS low_id", "id AS high_id")
    in_small_tasks(lambda: neighbours.similar_users(graph), rows=10)


@pytest.mark.parametrize("job", ["pages", "people"])
def test_hot_items_are_ranked_in_slices_without_per_pair_shuffle(
    spark, monkeypatch, job
):
    monkeypatch.setattr(overlap, "BATCHES_PER_TASK", 2)
    monkeypatch.setattr(overlap, "MEETINGS_PER_TASK", 6000)
    friends = build_adjacency_sets(random_pairs(0, 300, 3000))
    edges = [(user, friend) for user in friends for friend in friends[user]]
    expected = []
    for item, adjacent in friends.items():
        candidates = friends.keys() - {item} - (adjacent if job == "people" else set())
        ranked = sorted(
            (-len(adjacent & friends[other]), other) for other in candidates
        )[:10]
        expected += [
            (item, rank, other, -n)
            for rank, (n, other) in enumerate(ranked, 1)
            if -n >= 3
        ]
    if job == "pages":
        actual = pages.co_visited_pages(make_access_log(spark, edges))
    else:
        actual = neighbours.friend_suggestions(
            make_friend_graph(spark, edges), min_mutual=3
        )
    with shuffle_totals(spark) as metrics:
        assert to_multiset(actual) == to_multiset(expected)
    assert metrics["rows"] < len(edges) / 4

"""Compare sketch estimates with exact counts on tables large enough to force approximation."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithlens.graph import circles
from kithlens.model import BASE_TABLES
from kithlens.sketches import estimates, queries, slots
from kithlens.sources.tables import create_local_dataframe
from tests.support import (
    build_adjacency_sets,
    make_friend_graph,
    make_access_log,
    random_pairs,
    read_rows,
    shuffle_totals,
    write_rows,
)


@pytest.fixture(scope="module")
def log(odd_dir):
    """Return the edge-case log plus a 40,000-page crawler and three pages with large, overlapping audiences."""
    rng = random.Random(0)
    visits = [(1, 1000 + page) for page in range(40_000)]
    visits += [
        (1000 + visitor, page)
        for page in (1, 2, 3)
        for visitor in rng.sample(range(70_000), 15_000 * page)
    ]
    extra_rows = [
        (10**8 + i, *visit, "just viewed", rng.randrange(1, 20_000))
        for i, visit in enumerate(visits)
    ]
    return read_rows(odd_dir, "access_log") + extra_rows


@pytest.fixture(scope="module")
def data_dir(odd_dir, log, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sketched")
    for name in BASE_TABLES:
        write_rows(
            folder / f"{name}.parquet",
            name,
            log if name == "access_log" else read_rows(odd_dir, name),
        )
    return str(folder)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_distinct_pages(spark, data_dir, log):
    pages_by_user = group_by_key((row[1], row[2]) for row in log)
    rows = queries.approx_distinct_pages(spark, data_dir).collect()
    assert sorted(row.id for row in rows) == sorted(
        row[0] for row in read_rows(data_dir, "profiles")
    )
    for user_id, total, estimate in rows:
        assert total == len(pages_by_user[user_id])
        assert estimate == pytest.approx(
            len(set(pages_by_user[user_id]) - {None}), rel=0.05
        )


def test_reach_rollup(spark, data_dir, log):
    nationality_by_user = {row[0]: row[2] for row in read_rows(data_dir, "profiles")}
    visitors = group_by_key(
        (
            (
                nationality_by_user.get(user_id),
                window_days,
                time // (1440 * window_days),
            ),
            user_id,
        )
        for _, user_id, _, _, time in log
        if None not in (user_id, time)
        for window_days in (1, 7, 30, 90)
    )
    actual = {
        tuple(row[:3]): row[3:]
        for row in queries.approx_reach_rollup(spark, data_dir).collect()
    }
    assert actual == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for key, ids in visitors.items()
    }


def test_heavy_hitter_pages(spark, data_dir, log):
    counts = Counter(row[2] for row in log if row[2] is not None)
    total = counts.total()
    actual = dict(queries.approx_heavy_pages(spark, data_dir).collect())
    assert {page for page, n in counts.items() if n >= 0.002 * total} <= set(actual)
    for page, estimate in actual.items():
        assert counts[page] >= 0.0015 * total
        assert estimate == pytest.approx(counts[page], abs=0.0005 * total)


def test_heavy_hitter_threshold_is_inclusive(spark):
    assert (
        estimates.approx_heavy_pages(
            make_access_log(spark, [(None, page % 500) for page in range(1500)])
        ).count()
        == 500
    )


def test_activity_quantiles(spark, data_dir, log):
    degrees = Counter(
        user_id for row in read_rows(data_dir, "friendships") for user_id in row[1:3]
    )
    times_by_user = group_by_key((row[1], row[4]) for row in log)
    values = defaultdict(list)
    for user_id, _, nationality, _, _ in read_rows(data_dir, "profiles"):
        values[nationality, "friend_count"].append(degrees[user_id])
        values[nationality, "total_accesses"].append(len(times_by_user[user_id]))
        if set(times_by_user[user_id]) - {None}:
            values[nationality, "last_access"].append(
                min(set(times_by_user[user_id]) - {None})
            )
    rows = queries.approx_activity_quantiles(spark, data_dir).collect()
    assert Counter(tuple(row[:2]) for row in rows) == dict.fromkeys(values, 5)
    for nationality, metric, pct, user_count, value in rows:
        sorted_values = sorted(values[nationality, metric])
        assert user_count == len(sorted_values)
        assert value == sorted_values[-(-pct * user_count // 100) - 1]


def test_audience_overlap(spark, data_dir, log):
    visitors = group_by_key((row[2], row[1]) for row in log if row[2] is not None)
    top_pages = sorted(
        sorted(visitors, key=lambda page: (-len(visitors[page]), page))[:10]
    )
    rows = sorted(queries.approx_audience_overlap(spark, data_dir).collect())
    assert [tuple(row[:2]) for row in rows] == list(combinations(top_pages, 2))
    for page_a, page_b, union_size, intersection_size in rows:
        audience_a = set(visitors[page_a]) - {None}
        audience_b = set(visitors[page_b]) - {None}
        assert union_size == pytest.approx(len(audience_a | audience_b), rel=0.05)
        assert intersection_size == pytest.approx(
            len(audience_a & audience_b), abs=0.03 * len(audience_a | audience_b)
        )


def test_pages_with_only_null_visitors_have_empty_audiences(spark):
    rows = estimates.approx_audience_overlap(
        make_access_log(spark, [(None, 1), (None, 2), (5, 3)])
    ).collect()
    assert sorted(map(tuple, rows)) == [(1, 2, 0, 0), (1, 3, 1, 0), (2, 3, 1, 0)]


def test_hop_reach(spark):
    edges = (
        random_pairs(1, 1500, 3000)
        + [(0, node) for node in range(400)]
        + [(5000, 5001)]
    )
    adjacency = build_adjacency_sets(edges)
    rows = estimates.approx_hop_reach(make_friend_graph(spark, edges)).collect()
    assert len(rows) == len(adjacency)
    for user_id, degree, *hop_estimates in rows:
        assert degree == len(adjacency[user_id]) <= hop_estimates[0] <= hop_estimates[1]
        reachable = adjacency[user_id]
        for estimate in hop_estimates:
            reachable = reachable.union(*[adjacency[node] for node in reachable])
            assert estimate == pytest.approx(len(reachable - {user_id}), rel=0.15)


@pytest.mark.parametrize(
    "name", [name for name in vars(queries) if name.startswith("approx_")]
)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    for table_name in BASE_TABLES:
        write_rows(tmp_path / f"{table_name}.parquet", table_name, [])
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []


def test_hop_reach_is_exact_at_low_cardinality_and_avoids_per_edge_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(circles, "PART_LINKS", 2000)
    monkeypatch.setattr(circles, "MAX_TILE_BYTES", 200_000)
    path_edges = [(-i << 40, -(i + 1) << 40) for i in range(1, 200)]
    edges = random_pairs(2, 1500, 15_000) + path_edges
    graph = make_friend_graph(spark, edges)
    adjacency = build_adjacency_sets(edges)
    assert graph.degrees.count() == len(adjacency)
    with shuffle_totals(spark) as metrics:
        rows = estimates.approx_hop_reach(graph).collect()
    assert sorted(row.id for row in rows) == sorted(adjacency)
    for user_id, degree, *hop_estimates in rows:
        reachable = adjacency[user_id]
        assert degree == len(reachable)
        for estimate in hop_estimates:
            reachable = reachable.union(*[adjacency[node] for node in reachable])
            assert estimate == pytest.approx(
                len(reachable - {user_id}), rel=0 if user_id < 0 else 0.15
            )
    assert metrics["rows"] < 3 * len(adjacency)


def test_hll_register_estimates_match_merged_spark_sketches(spark):
    ids_df = spark.range(-3000, 3000).selectExpr(
        "id * 987654321987 AS id", "int(id > 2000) AS row", "id % 2 AS half"
    )
    partial_sketches_df = ids_df.groupBy("row", "half").agg(
        F.hll_sketch_agg("id", 10).alias("sketch")
    )
    expected_df = partial_sketches_df.groupBy("row").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    )
    values, row_indices, _ = np.array(ids_df.collect()).T
    sketches = slots.serialize_sketches(
        slots.build_hll_registers(row_indices, values, 2, 10)
    ).to_pylist()
    sketches_df = create_local_dataframe(
        spark, list(enumerate(sketches)), "row int, sketch binary"
    )
    assert dict(
        sketches_df.select("row", F.hll_sketch_estimate("sketch")).collect()
    ) == dict(expected_df.collect())

"""Test distributed ordering and pairwise operators against pure Python reference implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div, from_yymmdd, to_yymmdd
from kithlens.operators import overlap
from kithlens.operators.edges import except_pairs
from kithlens.operators.joins import anti_join
from kithlens.operators.ordering import with_row_number, running_totals, range_partition
from kithlens.sources.tables import create_local_dataframe
from kithlens.storage.scratch import materialize
from tests.support import (
    to_multiset,
    configured,
    build_adjacency_sets,
    force_multiple_partitions,
    random_pairs,
    shuffle_totals,
)


def test_floor_division_is_exact_at_boundary_values(spark):
    values = [-(2**63), -1441, -1440, -1, 0, 1439, 1440, 2**63 - 1]
    df = create_local_dataframe(spark, [(value,) for value in values], "value bigint")
    assert to_multiset(df.select("value", floor_div("value", 1440))) == to_multiset(
        (value, value // 1440) for value in values
    )


def test_yymmdd_parses_only_valid_dates_and_round_trips_regardless_of_time_zone(spark):
    days = [date(1970, 1, 1) + timedelta(offset) for offset in range(36_525)]
    parsed_df = (
        spark.range(1_000_000)
        .select("id", from_yymmdd(F.col("id").cast("string")).alias("day"))
        .dropna()
    )
    # This time zone skipped 30 December 2011.
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        actual = to_multiset(parsed_df.select("*", to_yymmdd(F.col("day"))))
    assert actual == to_multiset(
        (int(f"{day:%y%m%d}"), day, f"{day:%y%m%d}") for day in days
    )


def test_except_matches_nulls_but_anti_join_does_not(spark):
    left_df = create_local_dataframe(
        spark, [(1, 2), (1, 2), (2, 1), (None, 3)], "a bigint, b bigint"
    )
    right_df = create_local_dataframe(
        spark, [(2, 1), (2, 1), (None, 3)], "a bigint, b bigint"
    )
    assert to_multiset(except_pairs(left_df, right_df)) == to_multiset([(1, 2)])
    assert to_multiset(anti_join(left_df, right_df, ["a", "b"])) == to_multiset(
        [(1, 2), (1, 2), (None, 3)]
    )


def test_row_numbers_and_running_totals_are_correct_across_partitions(spark):
    rng = random.Random(1)
    rows = [(key, rng.randrange(-5, 50)) for key in rng.sample(range(-500, 500), 200)]
    df = create_local_dataframe(spark, rows, "key bigint, n bigint")
    sorted_rows = sorted(rows, reverse=True)
    with force_multiple_partitions(spark):
        assert range_partition(df, ["key"]).select("slice").distinct().count() == 8
        numbered_rows = to_multiset(with_row_number(df, [F.desc("key")], "position"))
        totals = to_multiset(running_totals(df, [F.desc("key")], {"total": "n"}))
    assert numbered_rows == to_multiset(
        (*row, position) for position, row in enumerate(sorted_rows, 1)
    )
    assert totals == to_multiset(
        (*row, total)
        for row, total in zip(sorted_rows, accumulate(n for _, n in sorted_rows))
    )


@pytest.mark.parametrize(
    ("min_shared", "more_hubs", "unrolled"),
    [(1, 0, 16), (2, 0, 16), (3, 194, 16), (2, 70, 0)],
)
def test_top_overlaps_are_exact_regardless_of_hub_count(
    spark, monkeypatch, min_shared, more_hubs, unrolled
):
    captured_dfs = []
    original_count_shared = overlap._count_shared
    monkeypatch.setattr(
        overlap,
        "_count_shared",
        lambda df, *args: captured_dfs.append(df) or original_count_shared(df, *args),
    )
    monkeypatch.setattr(overlap, "MAX_UNROLLED_WORDS", unrolled)
    rng = random.Random(min_shared)
    k = 2
    tags = defaultdict(set)
    for tag, size in enumerate([80, 70, 50, 30, 20, 12] + [4] * 30 + [11] * more_hubs):
        for item in rng.sample(range(90), size):
            tags[item].add(tag)
    # Exclude all top matches for some items so their results cannot come from a candidate shortlist.
    excluded = {(item, other) for item in range(80, 90) for other in range(70)}
    excluded |= {(other, item) for item, other in excluded}

    expected = []
    for item in tags:
        candidates = [
            other for other in tags if other != item and (item, other) not in excluded
        ]
        ranked = sorted(
            (-len(tags[item] & tags[other]), other) for other in candidates
        )[:k]
        expected += [
            (item, rank, other, -n)
            for rank, (n, other) in enumerate(ranked, 1)
            if -n >= min_shared
        ]

    item_tags_df = create_local_dataframe(
        spark,
        [(item, tag) for item in tags for tag in tags[item]],
        "item bigint, tag bigint",
    )
    excluded_df = create_local_dataframe(
        spark, list(excluded), "item bigint, other bigint"
    )
    assert to_multiset(
        overlap.top_overlaps(item_tags_df, k, min_shared, excluded_df, hub_size=10)
    ) == to_multiset(expected)
    assert {row.tag for row in captured_dfs[0].collect()} == set(range(6, 36))


def test_top_overlaps_avoids_shuffling_a_row_per_list_or_exclusion(spark):
    adjacency = build_adjacency_sets(random_pairs(0, 200, 8000))
    edges = [(user, friend) for user in adjacency for friend in adjacency[user]]
    item_tags_df = materialize(
        create_local_dataframe(spark, edges, "item bigint, tag bigint").coalesce(1)
    )
    expected = []
    for user, friends in adjacency.items():
        ranked = sorted(
            (-len(friends & adjacency[other]), other)
            for other in adjacency.keys() - friends - {user}
        )[:3]
        expected += [
            (user, rank, other, -n)
            for rank, (n, other) in enumerate(ranked, 1)
            if -n >= 2
        ]
    with shuffle_totals(spark) as shuffle_metrics:
        assert to_multiset(
            overlap.top_overlaps(item_tags_df, 3, 2, item_tags_df)
        ) == to_multiset(expected)
    assert shuffle_metrics["rows"] < len(edges) / 4

"""Tests that loads into large tables stay efficient and produce exact results. All test data is synthetic."""

import random
from collections import Counter

import pytest

from kithlens.loads import releases
from kithlens.operators import id_sets, joins
from kithlens.plans.extracts import Network
from kithlens.plans.report_jobs import read_report_lines, write_reports
from kithlens.sources.tables import create_local_dataframe
from tests.support import (
    to_multiset,
    configured,
    numbered_lines,
    random_pairs,
    shuffle_totals,
    table,
)

EDGE_CASE_IDS = [
    None,
    0,
    -1,
    -64,
    -65,
    63,
    64,
    2**63 - 1,
    -(2**63),
    64 * id_sets.FILTER_RUNS + 5,
]


def make_access_batches(spark, *batches):
    return [table(spark, "access_lines", numbered_lines(lines)) for lines in batches]


def test_initial_load_shuffles_each_existing_visit_only_twice(spark, village, tmp_path):
    num_visits = 40_000
    log = spark.range(num_visits, numPartitions=2).selectExpr(
        "id AS access_id",
        "id % 200 AS by_who",
        "id div 200 + 200 AS what_page",
        "'x' AS access_type",
        "id access_time",
    )
    network = village._replace(access_log=log.union(log.filter("access_id = 7")))
    with shuffle_totals(spark) as metrics:
        releases.load_and_report_changes(
            network, *make_access_batches(spark, [], [], ["-1,1,2,x,5"]), str(tmp_path)
        )
    assert num_visits < metrics["rows"] < 2.5 * num_visits
    assert (
        releases.latest_release(spark, str(tmp_path))[0].access_log.count()
        == num_visits + 1
    )


def test_initial_load_publishes_all_friend_pairs_but_diffs_only_changed_pairs(
    spark, village, tmp_path
):
    num_pairs = 20_000
    unchanged = spark.range(100, 100 + num_pairs, numPartitions=2).selectExpr(
        "id AS rel_id",
        "id AS person_a",
        "-id AS person_b",
        "'010101' AS since_yymmdd",
        "'Friend' AS description",
    )
    edge_cases = [
        (6, 2, 1, None, None),
        (6, 2, 1, None, None),
        (7, 5, 5, None, None),
        (8, None, 3, None, None),
    ]
    friendships = village.friendships.union(
        table(spark, "friendships", edge_cases)
    ).union(unchanged)
    batches = make_access_batches(
        spark,
        [],
        ["9,4,2,,", "10,,2,,", None],
        ["9,5,5,x,5", "10,1,4,,", "10,4,1,,", "11,,1,x,5", ""],
    )
    with shuffle_totals(spark) as metrics:
        changes = releases.load_and_report_changes(
            village._replace(friendships=friendships), *batches, str(tmp_path)
        )
    report_filter = "report = 'unvisited_friends'"
    assert to_multiset(changes.filter(report_filter).drop("report")) == to_multiset(
        [("5\t5", 1, 0), ("1\t4", 1, 0), ("2\t4", 0, 1)]
    )
    published = read_report_lines(
        spark, releases.latest_release(spark, str(tmp_path))[1]
    )
    assert published.filter(report_filter).count() == 2 * num_pairs + 7
    # Diffing both report lines of every pair across both snapshots would add four rows per pair to each metric.
    assert metrics["read"] < 27 * num_pairs
    assert metrics["rows"] < 4 * num_pairs


def test_reports_from_shared_aggregates_match_full_recompute_per_snapshot(
    spark, tmp_path
):
    rng = random.Random(0)
    times = [None, 5, 200_000, 300_000, 400_000]
    log = [
        (i, *pair, "x", rng.choice(times))
        for i, pair in enumerate(random_pairs(1, 30, 90))
    ]
    network = Network(
        table(
            spark,
            "profiles",
            [(i, f"Name\t{i}"[:6], "American", 1, None) for i in [*range(28), 3, None]],
        ),
        table(
            spark,
            "friendships",
            [(i, *pair, None, None) for i, pair in enumerate(random_pairs(2, 30, 200))],
        ),
        table(
            spark,
            "access_log",
            [*log, *log[::7], log[70], (5, 1, 2, "y", 9), *[(None, 3, 4, "x", 9)] * 2],
        ),
    )
    write_reports(spark, network._asdict().get, f"{tmp_path}/base")
    before, store_dir = (
        to_multiset(read_report_lines(spark, f"{tmp_path}/base")),
        f"{tmp_path}/store",
    )
    for first_id in (1000, 2000):
        pairs = [
            (first_id + i, rng.randrange(36), rng.randrange(36)) for i in range(120)
        ]
        visits = [(*pair, "x", rng.choice(times[1:])) for pair in pairs[40:]]
        lines = [f"{i},{a},{b},," for i, a, b in pairs[:50]], [
            ",".join(map(str, visit)) for visit in visits
        ]
        visits_before = set(to_multiset(network.access_log))
        changes = to_multiset(
            releases.load_and_report_changes(
                network,
                *make_access_batches(spark, ["33,New,Welsh,,"], *lines),
                store_dir,
            )
        )
        network, reports_dir = releases.latest_release(spark, store_dir)
        assert to_multiset(network.access_log) == to_multiset([*visits_before, *visits])
        write_reports(spark, network._asdict().get, f"{tmp_path}/{first_id}")
        after = to_multiset(read_report_lines(spark, f"{tmp_path}/{first_id}"))
        assert to_multiset(read_report_lines(spark, reports_dir)) == after
        assert changes == to_multiset(
            (*key, before[key], after[key])
            for key in before | after
            if before[key] != after[key]
        )
        before = after


@pytest.mark.parametrize(
    ("filter_runs", "spared"), [(3, 610), (id_sets.FILTER_RUNS, 1743)]
)
def test_duplicate_candidates_include_every_duplicate_id(
    spark, monkeypatch, filter_runs, spared
):
    monkeypatch.setattr(id_sets, "FILTER_RUNS", filter_runs)
    ids = [*range(1, 2000), *EDGE_CASE_IDS * 2, *[200] * 2, *[400] * 3, 900]
    df = create_local_dataframe(spark, [(i,) for i in ids], "id bigint")
    unique, candidates = (
        Counter(row.id for row in part.collect())
        for part in id_sets.split_duplicate_candidates(df, "id")
    )
    assert unique + candidates == Counter(ids)
    assert len(unique) == spared
    assert all(ids.count(i) == 1 for i in unique)


def test_large_batch_lookup_avoids_shuffling_all_existing_ids(spark, monkeypatch):
    monkeypatch.setattr(joins, "FEW_ARRIVALS", 5)
    existing_df = spark.range(20_000).union(
        create_local_dataframe(
            spark, [(None,), (-64,), (2**63 - 1,), (63,)], "id bigint"
        )
    )
    incoming_df = create_local_dataframe(
        spark, [(i,) for i in EDGE_CASE_IDS], "id bigint"
    )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffle_totals(spark) as metrics:
        new_records = to_multiset(
            joins.filter_new_records(incoming_df, existing_df, "id")
        )
    assert new_records == to_multiset(incoming_df.join(existing_df, "id", "left_anti"))
    assert metrics["rows"] < 1000


@pytest.mark.parametrize("ids", [[], [*range(-500, 500), None]], ids=["none", "many"])
def test_incoming_records_are_counted_during_materialization(spark, monkeypatch, ids):
    monkeypatch.setattr(joins, "FEW_ARRIVALS", 5)
    incoming_df, existing_df = (
        create_local_dataframe(spark, [(i,) for i in values], "id bigint")
        for values in (ids, [7, 7, None])
    )
    with shuffle_totals(spark) as metrics:
        assert to_multiset(
            joins.filter_new_records(incoming_df, existing_df, "id")
        ) == to_multiset((i,) for i in ids if i != 7)
    assert metrics["read"] == len(ids)

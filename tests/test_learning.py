"""Test ML jobs for holdout quality against independently computed baselines and for data leakage."""

import random
from collections import Counter
from functools import partial
from itertools import compress

import numpy as np
import pytest

from kithlens.graph.network import FriendGraph
from kithlens.learning import (
    behaviour,
    forecast,
    inactivity,
    nationality,
    queries,
    recommendations,
    ties,
)
from kithlens.learning.embeddings import embed_users
from kithlens.model import (
    BASE_TABLES,
    MINUTES_PER_DAY,
    FRIENDSHIP_KINDS,
    MINUTES_PER_QUARTER,
)
from kithlens.plans.extracts import Network
from tests.support import (
    to_multiset,
    connect_duckdb,
    build_adjacency_sets,
    make_friend_graph,
    random_pairs,
    read_rows,
    run_concurrently,
    table,
    write_rows,
)

EVALUATED_JOBS = {
    "inactivity": lambda network, output_dir: inactivity.predict_inactivity(
        network.friendships, network.access_log, output_dir
    ),
    "pages": lambda network, output_dir: recommendations.recommend_pages(
        FriendGraph.of(network.friendships), network.access_log, output_dir
    ),
    "friends": lambda network, output_dir: ties.predict_friendships(
        network.profiles, network.friendships, output_dir
    ),
    "kinds": lambda network, output_dir: ties.classify_friendships(
        network.profiles, network.friendships, output_dir
    ),
    "nationality": lambda network, output_dir: nationality.infer_nationality(
        network.profiles, FriendGraph.of(network.friendships), output_dir
    ),
    "forecast": lambda network, output_dir: forecast.forecast_daily_visits(
        network.access_log, output_dir
    ),
}
QUERIES = [
    name
    for name, value in vars(queries).items()
    if getattr(value, "__module__", None) == queries.__name__
]
IN_2023 = "coalesce(since_yymmdd RLIKE '^23[0-9]{4}$', false)"


def perturb_holdout(network, job_name):
    """Return the network with only the holdout data for `job_name` modified."""
    if job_name in ("inactivity", "pages", "forecast"):
        cutoff = (
            28 * MINUTES_PER_DAY - 1 if job_name == "forecast" else MINUTES_PER_QUARTER
        )
        return network._replace(
            access_log=network.access_log.where(
                f"access_time > {cutoff} OR access_id % 3 = 0"
            )
        )
    if job_name == "friends":
        return network._replace(friendships=network.friendships.where(f"NOT {IN_2023}"))
    if job_name == "kinds":
        description_expr = f"if({IN_2023}, 'Other', description) AS description"
        return network._replace(
            friendships=network.friendships.selectExpr(
                "* EXCEPT (description)", description_expr
            )
        )
    nationality_expr = "if(id = 1, 'Elsewhere', nationality) AS nationality"
    return network._replace(
        profiles=network.profiles.selectExpr("* EXCEPT (nationality)", nationality_expr)
    )


@pytest.fixture(scope="module")
def outcome(spark, medium_dir, tmp_path_factory):
    """Return a function that looks up a job's result and saved metrics on original or perturbed data."""

    def run_job(job_name, perturbed, output_dir):
        network = Network.load(spark, medium_dir)
        result_df = EVALUATED_JOBS[job_name](
            perturb_holdout(network, job_name) if perturbed else network, output_dir
        )
        result = result_df.toPandas().sort_values(
            result_df.columns[:2], ignore_index=True
        )
        return result, {
            row.metric: row[1:]
            for row in spark.read.parquet(f"{output_dir}/quality").collect()
        }

    cases = [
        (job_name, perturbed)
        for job_name in EVALUATED_JOBS
        for perturbed in (False, True)
    ]
    futures = run_concurrently(
        {
            case: partial(run_job, *case, str(tmp_path_factory.mktemp(case[0])))
            for case in cases
        }
    )
    return lambda job_name, perturbed=False: futures[job_name, perturbed].result()


def area_under_curve(positives, negatives):
    sorted_negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(
        sorted_negatives, positives, "left"
    ) + np.searchsorted(sorted_negatives, positives, "right")
    return doubled_ranks.mean() / 2 / len(sorted_negatives)


def assert_ranked(result, user_col):
    for _, group in result.groupby(user_col):
        assert list(group.place) == list(range(1, len(group) + 1))
        assert group.score.is_monotonic_decreasing and group.score.between(0, 1).all()


def test_inactivity_risk_beats_idle_time_and_constant_baselines(outcome, medium_dir):
    (result, metrics), (perturbed_result, _) = outcome("inactivity"), outcome(
        "inactivity", perturbed=True
    )
    ground_truth = connect_duckdb(medium_dir).sql(
        f"""SELECT by_who, min(access_time) > {MINUTES_PER_QUARTER} AS went_idle,
                min(access_time) FILTER (access_time > {MINUTES_PER_QUARTER}) AS idle
            FROM access_log WHERE by_who IS NOT NULL GROUP BY by_who HAVING idle IS NOT NULL ORDER BY by_who"""
    )
    by_who, went_idle, idle_minutes = map(np.array, zip(*ground_truth.fetchall()))
    assert (list(result.by_who), list(result.went_idle)) == (
        list(by_who),
        list(went_idle),
    )
    auc_scores = [
        area_under_curve(scores[went_idle], scores[~went_idle])
        for scores in (result.risk, idle_minutes)
    ]
    errors = [((result.risk - went_idle) ** 2).mean(), went_idle.var()]
    assert auc_scores[0] > auc_scores[1] and errors[0] < errors[1]
    assert metrics == {
        "area_under_roc": pytest.approx(auc_scores),
        "mean_squared_error": pytest.approx(errors),
    }
    assert list(perturbed_result.risk) == pytest.approx(list(result.risk), abs=1e-9)


def test_recommended_pages_are_unvisited_and_beat_popularity_baseline(
    outcome, medium_dir
):
    (result, metrics), (perturbed_result, _) = outcome("pages"), outcome(
        "pages", perturbed=True
    )
    log_rows = [
        row
        for row in read_rows(medium_dir, "access_log")
        if None not in (*row[1:3], row[4]) and row[1] != row[2]
    ]
    train_pairs, holdout_pairs = (
        {row[1:3] for row in log_rows if (row[4] > MINUTES_PER_QUARTER) == is_train}
        for is_train in (True, False)
    )
    visitor_counts = Counter(page for _, page in train_pairs)
    ranked_pages = sorted(
        visitor_counts, key=lambda page: (-visitor_counts[page], page)
    )
    baseline_pairs = {
        (user, page)
        for user in {user for user, _ in train_pairs}
        for page in [
            page
            for page in ranked_pages
            if page != user and (user, page) not in train_pairs
        ][:10]
    }
    predicted_pairs = set(zip(result.by_who, result.what_page))
    assert len(predicted_pairs) == len(result) == len(baseline_pairs)
    assert not predicted_pairs & train_pairs and all(
        user != page and page in visitor_counts for user, page in predicted_pairs
    )
    assert_ranked(result, "by_who")
    assert metrics["hits"] == (
        len(predicted_pairs & holdout_pairs),
        len(baseline_pairs & holdout_pairs),
    )
    assert len(predicted_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)
    assert list(perturbed_result.what_page) == list(result.what_page)
    assert list(perturbed_result.score) == pytest.approx(list(result.score), abs=1e-9)


def test_friendship_predictions_are_competitive_with_mutual_friends_baseline(
    outcome, medium_dir
):
    (result, metrics), (perturbed_result, _) = outcome("friends"), outcome(
        "friends", perturbed=True
    )
    rows = read_rows(medium_dir, "friendships")
    full_adjacency = build_adjacency_sets(row[1:3] for row in rows)
    train_adjacency = build_adjacency_sets(
        row[1:3]
        for row in rows
        if not (len(row[3] or "") == 6 and row[3].startswith("23"))
    )
    baseline_hits = 0
    for user, friends in train_adjacency.items():
        mutual_counts = Counter(
            candidate
            for friend in friends
            for candidate in train_adjacency[friend] - friends - {user}
        )
        top_candidates = sorted(
            (-n, candidate) for candidate, n in mutual_counts.items() if n >= 2
        )[:10]
        baseline_hits += sum(
            candidate in full_adjacency[user] for _, candidate in top_candidates
        )
    predicted_pairs = set(zip(result.user_id, result.candidate_id))
    assert len(predicted_pairs) == len(result) and all(
        candidate != user and candidate not in train_adjacency[user]
        for user, candidate in predicted_pairs
    )
    assert_ranked(result, "user_id")
    hits = sum(candidate in full_adjacency[user] for user, candidate in predicted_pairs)
    assert metrics["hits"] == (hits, baseline_hits)
    assert hits >= 0.95 * baseline_hits
    assert list(perturbed_result.candidate_id) == list(result.candidate_id)
    assert list(perturbed_result.score) == pytest.approx(list(result.score), abs=1e-9)


def test_friendship_classifier_beats_majority_class_baseline(outcome):
    (result, metrics), (perturbed_result, _) = outcome("kinds"), outcome(
        "kinds", perturbed=True
    )
    holdout = result[result.held_out & result.label.notna()]
    model_accuracy, baseline_accuracy = metrics["accuracy"]
    assert model_accuracy == pytest.approx((holdout.label == holdout.predicted).mean())
    assert (
        model_accuracy
        > baseline_accuracy
        >= holdout.label.value_counts(normalize=True).max() - 0.01
    )
    assert result.predicted.isin(FRIENDSHIP_KINDS).all()
    assert list(perturbed_result.predicted) == list(result.predicted)


def test_nationality_inference_matches_or_beats_majority_vote_baseline(
    outcome, medium_dir
):
    (result, metrics), (perturbed_result, _) = outcome("nationality"), outcome(
        "nationality", perturbed=True
    )
    labels = {
        row[0]: row[2]
        for row in read_rows(medium_dir, "profiles")
        if row[2] is not None
    }
    adjacency = build_adjacency_sets(
        row[1:3] for row in read_rows(medium_dir, "friendships")
    )
    baseline_correct = 0
    for user, label in labels.items():
        votes = Counter(
            labels[friend] for friend in adjacency.get(user, ()) if friend in labels
        )
        baseline_correct += label == min(
            votes, key=lambda vote: (-votes[vote], vote.encode()), default=None
        )
    accuracy = (result.nationality == result.predicted).sum() / len(labels)
    assert metrics["accuracy"] == pytest.approx(
        (accuracy, baseline_correct / len(labels))
    )
    assert accuracy >= baseline_correct / len(labels)
    assert result.predicted.isin(set(labels.values())).all()
    assert list(perturbed_result[perturbed_result.id == 1].predicted) == list(
        result[result.id == 1].predicted
    )


def test_nationality_inference_excludes_own_label(spark, tmp_path):
    def predict(case_name, labels):
        profiles_df = table(
            spark,
            "profiles",
            [(i, None, label, None, "Chess") for i, label in enumerate(labels)],
        )
        predictions_df = nationality.infer_nationality(
            profiles_df, make_friend_graph(spark, []), str(tmp_path / case_name)
        )
        return [row.predicted for row in predictions_df.orderBy("id").collect()]

    assert predict("two", ["A", "B", None]) == ["B", "A", "A"]
    assert predict("one", ["A", None]) == [None, "A"]


def test_nationality_prediction_is_invariant_to_own_label(spark, tmp_path):
    rng = random.Random(5)
    small_network = {1: ("A", "Chess"), 2: ("A", "Chess"), 3: ("B", "Darts")}, [
        (1, 2),
        (1, 3),
    ]
    random_network = {
        i: (rng.choice("AB"), rng.choice("xy")) for i in range(9)
    }, random_pairs(5, 9, 14)

    def predict(attributes, edges, user, new_label):
        rows = [
            (i, None, new_label if i == user else label, None, hobby)
            for i, (label, hobby) in attributes.items()
        ]
        output_dir = str(tmp_path / f"{len(attributes)}-{user}-{new_label}")
        predictions_df = nationality.infer_nationality(
            table(spark, "profiles", rows), make_friend_graph(spark, edges), output_dir
        )
        return predictions_df.where(f"id = {user}").first().predicted

    cases = [(*small_network, 1), (*random_network, 0), (*random_network, 3)]
    labels = ("A", "B", None)
    futures = run_concurrently(
        {
            (i, label): partial(predict, *case, label)
            for i, case in enumerate(cases)
            for label in labels
        }
    )
    assert [
        len({futures[i, label].result() for label in labels}) for i in range(len(cases))
    ] == [1] * len(cases)


def test_friend_candidates_are_invariant_to_hub_size_and_include_top_matches(spark):
    rng = random.Random(2)
    edges = random_pairs(2, 60, 70) + [
        (hub, friend) for hub in (0, 1) for friend in range(hub, 45)
    ]
    attributes = {
        i: (f"N {rng.choice('abcde')}", rng.choice(["A", "B", None]), rng.choice("xyz"))
        for i in range(55)
    }
    profiles_df = table(
        spark,
        "profiles",
        [
            (i, name, user_nationality, None, hobby)
            for i, (name, user_nationality, hobby) in attributes.items()
        ],
    )
    with_hubs, without_hubs = (
        to_multiset(
            ties.friend_candidates(
                make_friend_graph(spark, edges), profiles_df, 2, hub_size
            )
        )
        for hub_size in (10, 1000)
    )
    assert with_hubs == without_hubs
    adjacency = build_adjacency_sets(edges)
    for user, friends in adjacency.items():
        weights = [rng.expovariate(0.5) for _ in ties.MATCH_FEATURES]

        def score(candidate):
            matches = [
                a is not None and a == b
                for a, b in zip(attributes.get(user, ()), attributes.get(candidate, ()))
            ]
            return (
                len(friends & adjacency[candidate]) + sum(compress(weights, matches)),
                -candidate,
            )

        candidates = (
            {candidate for friend in friends for candidate in adjacency[friend]}
            - friends
            - {user}
        )
        assert all(
            (user, candidate, len(friends & adjacency[candidate])) in with_hubs
            for candidate in sorted(candidates, key=score)[-2:]
        )


def test_forecast_uses_full_history_when_most_accurate(spark, tmp_path):
    # Traffic alternates between high and low every four weeks, which biases short windows but not the full history.
    counts = [
        20 * (day // 28 % 2) if day < 700 else 10 + 30 * (day == 1000)
        for day in range(1428)
    ]
    log_rows = [
        (0, 1, 2, "reported", day * MINUTES_PER_DAY)
        for day, visit_count in enumerate(counts)
        for _ in range(visit_count)
    ]
    forecast_df = forecast.forecast_daily_visits(
        table(spark, "access_log", log_rows), str(tmp_path), history_weeks=[4]
    )
    daily_counts_df = forecast._daily_counts(table(spark, "access_log", log_rows), 147)
    backtest_df = forecast._backtest_forecasts(daily_counts_df, 28, [0], 1427).where(
        "origin = 28 AND trend = 0 AND level > 0"
    )
    expected = {day: np.mean(counts[28 + day % 7 :: 7]) for day in range(28)}
    assert {
        row.days_ago: row.forecast for row in backtest_df.collect()
    } == pytest.approx(expected)
    assert all(
        9 < row.forecast < 11
        for row in forecast_df.where("access_type = 'reported'").collect()
    )


def test_forecast_is_competitive_with_weekday_mean_baseline(outcome, medium_dir):
    (result, metrics), (perturbed_result, _) = outcome("forecast"), outcome(
        "forecast", perturbed=True
    )
    counts = Counter(
        (row[3], row[4] // MINUTES_PER_DAY)
        for row in read_rows(medium_dir, "access_log")
        if row[4] is not None
    )
    keys = list(zip(result.access_type, result.days_ago))
    weekday_means = [
        np.mean(
            [counts[access_type, past_day] for past_day in range(28 + day % 7, 84, 7)]
        )
        for access_type, day in keys
    ]
    errors = [
        (predictions - result.actual).abs().mean()
        for predictions in (result.forecast, weekday_means)
    ]
    assert len(set(keys)) == 140 and list(result.actual) == [
        counts[key] for key in keys
    ]
    assert metrics["mean_absolute_error"] == pytest.approx(errors)
    assert errors[0] <= 1.1 * errors[1]
    assert list(perturbed_result.forecast) == pytest.approx(list(result.forecast))


def test_forecast_extrapolates_linear_trend(spark, tmp_path):
    access_times = [
        day * MINUTES_PER_DAY
        for day in range(330)
        for _ in range(330 - day + 20 * (day % 7 == 0))
    ]
    access_log_df = table(
        spark,
        "access_log",
        [
            (i, 1, 2, "reported", access_time)
            for i, access_time in enumerate(access_times)
        ],
    )
    rows = forecast.forecast_daily_visits(access_log_df, str(tmp_path)).collect()
    assert [row.forecast for row in rows] == pytest.approx([row.actual for row in rows])


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(
    spark, medium_dir, tmp_path
):
    result = behaviour.segment_users(
        Network.load(spark, medium_dir).access_log, str(tmp_path)
    ).toPandas()
    points = result[list(behaviour.ACCESS_SHARE_FEATURES)].to_numpy()
    rng = np.random.default_rng(0)

    def compute_inertia(labels):
        return sum(
            ((points[labels == n] - points[labels == n].mean(axis=0)) ** 2).sum()
            for n in set(labels)
        )

    def run_kmeans():
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(50):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in set(labels)]
            )
        return labels

    assert compute_inertia(result.segment.to_numpy()) <= 1.15 * min(
        compute_inertia(run_kmeans()) for _ in range(10)
    )
    saved_segments = spark.read.parquet(str(tmp_path / "segments")).collect()
    assert {row.segment: row.users for row in saved_segments} == Counter(result.segment)
    view_share_sql = "SELECT by_who, avg((access_type IS NOT DISTINCT FROM 'just viewed')::INT) FROM access_log GROUP BY by_who"
    view_shares = dict(connect_duckdb(medium_dir).sql(view_share_sql).fetchall())
    assert list(result.share_view) == pytest.approx(
        [view_shares[visitor] for visitor in result.by_who]
    )


def test_injected_crawler_and_spammer_are_flagged_as_anomalies(
    spark, medium_dir, tmp_path
):
    crawler = -1
    spammer = -2
    network = Network.load(spark, medium_dir)
    visits = [(crawler, page, "just viewed", 500 * page) for page in range(1, 1500)]
    visits += [
        (spammer, page, "left a note", 1000 + page // 6) for page in range(1, 120)
    ]
    access_log_df = network.access_log.union(
        table(spark, "access_log", [(-i, *visit) for i, visit in enumerate(visits)])
    )
    scores_df = behaviour.score_unusual_visitors(
        FriendGraph.of(network.friendships), access_log_df, str(tmp_path)
    )
    result = scores_df.toPandas().set_index("by_who")
    assert result.is_unusual[[crawler, spammer]].all()
    assert result.main_signal[crawler] == "roaming"
    assert result.main_signal[spammer] in ("burst", "cold_contact")
    assert result.is_unusual.mean() < 0.02


@pytest.mark.parametrize("fans", [0, 12_000])
def test_embeddings_place_friends_closer_than_non_friends(spark, medium_dir, fans):
    edges = [row[1:3] for row in read_rows(medium_dir, "friendships")] + [
        (1, -i) for i in range(fans)
    ]
    vectors = {
        row.id: np.array(row.embedding)
        for row in embed_users(make_friend_graph(spark, edges)).collect()
    }
    adjacency = build_adjacency_sets(edges)
    users = sorted(vectors)
    rng = random.Random(0)
    assert users == sorted(adjacency)
    assert all(
        len(vector) == 32 and np.linalg.norm(vector) == pytest.approx(1)
        for vector in vectors.values()
    )
    sampled_pairs = [rng.sample(users, 2) for _ in range(5000)]
    friend_similarities = [
        vectors[a] @ vectors[b] for a in adjacency for b in adjacency[a]
    ]
    assert (
        area_under_curve(
            friend_similarities,
            [
                vectors[a] @ vectors[b]
                for a, b in sampled_pairs
                if b not in adjacency[a]
            ],
        )
        > 0.92
    )


def test_all_jobs_handle_empty_and_single_row_tables(spark, tmp_path):
    single_row_tables = {
        "profiles": [(1, None, None, None, None)],
        "friendships": [(1, 1, 2, None, None)],
        "access_log": [(1, 1, 2, None, 500_000)],
    }
    for name in BASE_TABLES:
        write_rows(tmp_path / "none" / f"{name}.parquet", name, [])
        write_rows(tmp_path / "one" / f"{name}.parquet", name, single_row_tables[name])

    def run_query(name, dataset):
        return getattr(queries, name)(spark, str(tmp_path / dataset)).collect()

    futures = run_concurrently(
        {
            (name, dataset): partial(run_query, name, dataset)
            for name in QUERIES
            for dataset in ("none", "one")
        }
    )
    assert {
        name: (len(futures[name, "none"].result()), len(futures[name, "one"].result()))
        for name in QUERIES
    } == {
        "predict_inactivity": (0, 1),
        "recommend_pages": (0, 0),
        "predict_friendships": (0, 0),
        "classify_friendships": (0, 1),
        "infer_nationality": (0, 1),
        "segment_users": (0, 1),
        "score_unusual_visitors": (0, 1),
        "forecast_daily_visits": (140, 140),
        "embed_users": (0, 2),
    }

"""Tests for synthetic data generation: exact row counts, uniform sampling and reproducibility."""

import math
import re
from collections import Counter
from datetime import datetime
from itertools import combinations

import pytest

from kithlens.generation import jobs, queries, tables
from kithlens.model import ACCESS_TYPES, FRIENDSHIP_KINDS
from kithlens.sources.delimited import REPLACED_DIR
from tests.support import to_multiset, get_executed_plan, read_rows


def assert_drawn_from(values, population):
    """Assert that each value's count is within five standard deviations of uniform sampling from `population`."""
    counts = Counter(values)
    weights = Counter(population)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        expected = counts.total() * weight / weights.total()
        assert abs(counts[value] - expected) <= 5 * math.sqrt(expected), value


@pytest.mark.parametrize("users", [0, 1, 2, 3, 12, 13])
def test_complete_graph_contains_each_pair_once(spark, users):
    all_pairs = list(combinations(range(1, users + 1), 2))
    rows = tables.generate_friendships(spark, users, len(all_pairs)).collect()
    assert (
        sorted(tuple(sorted((row.person_a, row.person_b))) for row in rows) == all_pairs
    )
    with pytest.raises(ValueError, match="different pairs"):
        tables.generate_friendships(spark, users, len(all_pairs) + 1)


def test_friendships_are_uniform_and_need_no_shuffle(spark):
    friendships = tables.generate_friendships(spark, 1000, 60_000)
    assert "Exchange" not in get_executed_plan(friendships)
    ids, person_a_ids, person_b_ids, dates, kinds = zip(*friendships.collect())
    assert sorted(ids) == list(range(1, 60_001))
    assert (
        len(
            {
                frozenset(pair)
                for pair in zip(person_a_ids, person_b_ids)
                if pair[0] != pair[1]
            }
        )
        == 60_000
    )
    assert_drawn_from(person_a_ids, range(1, 1001))
    assert_drawn_from(person_b_ids, range(1, 1001))
    assert_drawn_from(
        [a < b for a, b in zip(person_a_ids, person_b_ids)], [True, False]
    )
    assert_drawn_from(
        [(a - b) % 1000 for a, b in zip(person_a_ids, person_b_ids)], range(1, 1000)
    )
    assert_drawn_from(kinds, FRIENDSHIP_KINDS)
    assert all(
        f"{datetime.strptime(text, '%y%m%d'):%y%m%d}" == text for text in set(dates)
    )
    assert_drawn_from(
        [int(text[:2]) for text in dates], [year % 100 for year in range(1970, 2024)]
    )


def test_pair_indices_do_not_overflow_for_billions_of_users(spark):
    rows = tables.generate_friendships(spark, 10**10, 1000).collect()
    assert_drawn_from(
        [(user - 1) // 10**9 for row in rows for user in (row.person_a, row.person_b)],
        range(10),
    )


def test_visits_are_uniform_and_self_visits_are_resampled(spark):
    _, visitors, pages, access_types, times = zip(
        *tables.generate_access_log(spark, 9, 90_000).collect()
    )
    assert_drawn_from(visitors, range(1, 10))
    assert_drawn_from(access_types, ACCESS_TYPES)
    assert_drawn_from([(time - 1) // 100_000 for time in times], range(10))
    targets = [
        "none" if page == 0 else "own" if page == visitor else "other"
        for visitor, page in zip(visitors, pages)
    ]
    assert_drawn_from(targets, ["none", "own"] + ["other"] * 88)


def test_profiles_sample_word_list_rows_verbatim(spark, tmp_path):
    (tmp_path / "nationalities.csv").write_text("Nationality\nWelsh \nFaroese\n")
    (tmp_path / "hobbies.csv").write_text(
        "Hobby-name,Type\nChess,a\nChess,b\nRowing,a\n"
    )
    paths = [
        str(tmp_path / name)
        for name in ("nationalities.csv", "hobbies.csv", "profiles")
    ]
    ids, names, nationalities, codes, hobbies = zip(
        *jobs.write_profiles(spark, *paths, users=6000).collect()
    )
    assert sorted(ids) == list(range(1, 6001))
    assert all(re.fullmatch("[A-Z][a-z]+ [A-Z][a-z]+", name) for name in names)
    assert len(set(names)) > 5000
    assert_drawn_from(codes, range(1, 51))
    expected_combinations = [
        (a, b) for a in ("Welsh ", "Faroese") for b in ("Chess", "Chess", "Rowing")
    ]
    assert_drawn_from(zip(nationalities, hobbies), expected_combinations)


@pytest.mark.parametrize(
    "generate", [tables.generate_friendships, tables.generate_access_log]
)
def test_generated_rows_depend_on_seed_not_partitioning(spark, monkeypatch, generate):
    rows = to_multiset(generate(spark, 50, 300, seed=1))
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 7)
    assert to_multiset(generate(spark, 50, 300, seed=1)) == rows
    assert to_multiset(generate(spark, 50, 300, seed=2)) != rows


def test_synthetic_tables_match_source_row_counts(spark, small_dir):
    assert queries.generate_friendships(spark, small_dir).count() == len(
        read_rows(small_dir, "friendships")
    )
    assert queries.generate_access_log(spark, small_dir).count() == len(
        read_rows(small_dir, "access_log")
    )


def test_word_list_delimiters_become_spaces_in_inline_and_join_plans(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "lands.csv").write_text('Nationality\n"Far, Away"\nÉtoile\nZed\n')
    (tmp_path / "hobbies.csv").write_text('Hobby-name\n"Two\nlines"\n')

    def generate_profiles(path):
        return to_multiset(
            jobs.write_profiles(
                spark,
                f"{tmp_path}/lands.csv",
                f"{tmp_path}/hobbies.csv",
                path,
                users=60,
            )
        )

    rows = generate_profiles(f"{tmp_path}/inline")
    assert {(row[2], row[4]) for row in rows} == {
        (nationality, "Two lines") for nationality in ("Far  Away", "Étoile", "Zed")
    }
    replaced_values = spark.read.parquet(f"{tmp_path}/inline/{REPLACED_DIR}")
    assert to_multiset(replaced_values) == to_multiset(
        [("nationality", "Far, Away"), ("hobby", "Two\nlines")]
    )
    monkeypatch.setattr(tables, "MAX_INLINE_ENTRIES", 2)
    assert generate_profiles(f"{tmp_path}/joined") == rows

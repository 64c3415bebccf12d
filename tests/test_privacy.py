"""Test user archive exports and the pseudonymized release."""

import hashlib
import json

import pytest

from kithlens.plans import privacy
from kithlens.plans.extracts import Network
from tests.support import (
    to_multiset,
    build_adjacency_sets,
    force_multiple_partitions,
    read_rows,
    read_output_lines,
)

# Dummy secret used only in these tests.
SECRET = "only-a-test"


def pseudonym(person):
    return hashlib.sha256(f"{SECRET}:{person}".encode()).hexdigest()


def test_archives_contain_all_friends_and_visits_in_order(spark, odd_dir, tmp_path):
    adjacency = build_adjacency_sets(
        row[1:3] for row in read_rows(odd_dir, "friendships")
    )
    log_rows = sorted(
        set(read_rows(odd_dir, "access_log")),
        key=lambda row: (row[4] is None, row[4], row[0]),
    )
    expected = []
    for person, *attributes in sorted(read_rows(odd_dir, "profiles")):
        friends_and_visits = sorted(adjacency.get(person, ())), [
            (row[0], *row[2:]) for row in log_rows if row[1] == person
        ]
        for part_no, start in enumerate(
            range(0, max(*map(len, friends_and_visits), 1), 7), 1
        ):
            expected.append(
                (
                    person,
                    part_no,
                    *attributes,
                    *[entries[start : start + 7] for entries in friends_and_visits],
                )
            )
    with force_multiple_partitions(spark):
        archives_df = privacy.export_user_archives(
            Network.load(spark, odd_dir), str(tmp_path / "out"), part_size=7
        )
    assert [
        tuple(row) for row in archives_df.orderBy("id", "part_no").collect()
    ] == expected
    assert [list(json.loads(line)) for line in read_output_lines(tmp_path / "out")] == [
        archives_df.columns
    ] * len(expected)


def test_pseudonymization_hashes_ids_consistently_and_suppresses_rare_values(
    village, tmp_path
):
    pseudonymized = privacy.pseudonymize_network(
        village, str(tmp_path / "release"), SECRET, k=2
    )
    expected_profiles = {
        1: ("American", "Chess"),
        3: ("American", "Chess"),
        2: ("Welsh", None),
        10: ("Welsh", None),
    }
    expected_profiles |= {4: (None, None), 5: (None, None)}
    assert to_multiset(pseudonymized.profiles) == to_multiset(
        (pseudonym(person), *attributes)
        for person, attributes in expected_profiles.items()
    )
    for original_df, pseudonymized_df in zip(
        village[1:], pseudonymized[1:], strict=True
    ):
        assert to_multiset(pseudonymized_df) == to_multiset(
            (row[0], *map(pseudonym, row[1:3]), *row[3:])
            for row in original_df.collect()
        )
    assert not any(
        SECRET.encode() in path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    )
    with pytest.raises(FileExistsError):
        privacy.pseudonymize_network(village, str(tmp_path / "release"), SECRET)

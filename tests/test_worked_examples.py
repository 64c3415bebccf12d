"""Test jobs on small synthetic boundary cases against hand-computed expected results."""

import inspect
from datetime import date
from functools import partial
from typing import NamedTuple

import pytest

from kithlens.catalog import JOBS
from kithlens.graph.network import FriendGraph
from kithlens.model import (
    BEFRIENDED,
    MINUTES_PER_DAY,
    LIKED,
    MINUTES_PER_MONTH,
    NOTED,
    MINUTES_PER_QUARTER,
    REPORTED,
    TABLES,
    VIEWED,
)
from tests.support import (
    FileStreamSource,
    to_multiset,
    numbered_lines,
    selected_cases,
    run_concurrently,
    table,
)


class Example(NamedTuple):
    tables: dict[str, list[tuple]]
    expected: list[tuple]
    options: dict = {}


def make_visits(*rows):
    """Build access log rows from (visitor, page, time) or (visitor, page, time, type), with IDs starting at 1."""
    return {
        "access_log": [
            (i, *row[:2], (*row, VIEWED)[3], row[2]) for i, row in enumerate(rows, 1)
        ]
    }


def friends(*rows):
    """Build friendship rows from (a, b) or (a, b, date), with IDs starting at 1."""
    return {
        "friendships": [(i, *(*row, None)[:3], None) for i, row in enumerate(rows, 1)]
    }


def make_profiles(*rows):
    """Build profile rows named P1, P2 and so on from (nationality, hobby)."""
    return {
        "profiles": [
            (i, f"P{i}", nationality, 1, hobby)
            for i, (nationality, hobby) in enumerate(rows, 1)
        ]
    }


THREE_PROFILES = make_profiles(("A", "x"), ("A", "y"), ("B", None))

# Triangle 1-2-3, edge 3-4 and a separate component 8-9, plus a duplicate edge, a self-loop and a null endpoint.
KITE_GRAPH = friends((1, 2), (2, 3), (3, 1), (3, 4), (8, 9), (2, 1), (4, 4), (1, None))

EXAMPLES = {
    # A 30-minute gap continues a session; a 31-minute gap starts a new one.
    "visit_sessions": Example(
        make_visits(
            (1, None, 100),
            (1, 5, 100),
            (1, 5, 70),
            (1, 6, 39),
            (1, 7, None),
            (None, 7, 39),
        ),
        [(1, 1, 100, 70, 3, 1, None), (1, 2, 39, 39, 1, 1, 6)],
    ),
    # Only visitor 3 visits strictly within the inactive period. A gap of exactly 90 days does not count as inactivity.
    "returning_users": Example(
        make_visits(
            (1, 9, 2 * MINUTES_PER_QUARTER + 2),
            (1, 9, MINUTES_PER_QUARTER + 2),
            (1, 9, 1),
            (2, 1, 1),
            (3, 1, 2),
            (3, 1, 5),
            (None, 1, 5),
        ),
        [(1, MINUTES_PER_QUARTER + 2, 1, 1)],
    ),
    # The rolling window for day 0 includes day 89 and excludes day 90.
    "rolling_active_users": Example(
        make_visits(
            (1, 9, MINUTES_PER_DAY - 1),
            (2, 9, 89 * MINUTES_PER_DAY),
            (3, 9, 90 * MINUTES_PER_DAY),
        ),
        [(0, 1, 1, 1, 2, 1), (89, 1, 2, 2, 2, 0), (90, 1, 1, 1, 1, 0)],
    ),
    "retention_cohorts": Example(
        make_visits(
            (1, 9, 2 * MINUTES_PER_MONTH),
            (2, 9, 3 * MINUTES_PER_MONTH - 1),
            (1, 9, 5),
            (1, 9, 6),
            (3, 9, MINUTES_PER_MONTH - 1),
        ),
        [(2, 0, 2, 2, 1.0), (2, 2, 1, 2, 0.5), (0, 0, 1, 1, 1.0)],
    ),
    "activity_cube": Example(
        THREE_PROFILES | make_visits((1, 9, 5), (1, 9, 6), (None, 9, 7)),
        [
            (
                nationality_bit + 2 * (access_type is None) + (period is None),
                nationality,
                access_type,
                period,
                *counts,
            )
            for nationality_bit, nationality, counts in [
                (0, "A", (2, 1)),
                (0, None, (1, 0)),
                (4, None, (3, 1)),
            ]
            for access_type in (VIEWED, None)
            for period in (0, None)
        ],
    ),
    # Two pages tie at rank 1, so the next page gets rank 3.
    "page_audience": Example(
        make_visits(
            (1, 5, 1),
            (1, 5, 2, REPORTED),
            (2, 6, 1, "Reported"),
            (None, 6, 1, REPORTED),
            (7, 7, 1),
            (1, None, 1),
        ),
        [(5, 2, 1, 1, 1, 1), (6, 2, 1, 0, 0, 1), (7, 1, 1, 0, 0, 3)],
    ),
    "top_pages_per_nationality": Example(
        THREE_PROFILES
        | make_visits(
            (1, 9, 1),
            (2, 9, 1),
            (1, 3, 1),
            (2, 2, 1),
            (3, 1, 1),
            (3, 1, 1),
            (8, 1, 1),
            (3, None, 1),
        ),
        [("A", 1, 9, 2, None), ("A", 2, 2, 1, "P2"), ("B", 1, 1, 2, "P1")],
        {"k": 2},
    ),
    # Visitor 2 views and likes in the same minute; visitor 3 leaves a note and adds a friend in the same minute.
    "engagement_funnel": Example(
        make_visits(
            *[(visitor, 9, 50) for visitor in (1, 2, 3, 9)],
            *[
                (1, 9, 49, LIKED),
                (1, 9, 48, BEFRIENDED),
                (2, 9, 50, LIKED),
                (3, 9, 9, NOTED),
                (3, 9, 9, BEFRIENDED),
            ],
        ),
        [(9, 3, 2, 1)],
    ),
    # Day 8 is outside the 7-day lookback for day 0, and equal counts do not qualify as trending.
    "trending_pages": Example(
        make_visits(
            *[(None, 5, day * MINUTES_PER_DAY) for day in (0, 0, 0, 7, 7, 8, 8)],
            (1, 6, 1),
        ),
        [(5, 0, 3, 2), (5, 8, 2, 0)],
        {"min_visits": 2},
    ),
    "next_pages": Example(
        make_visits(
            (1, 5, 100),
            (1, 5, 99),
            (1, 7, 69),
            (1, 8, 38),
            (2, 5, 9),
            (2, 6, 9),
            (3, 5, 2),
            (3, 7, 1),
        ),
        [(5, 1, 7, 2), (5, 2, 6, 1)],
    ),
    "dedupe_undirected": Example(
        friends((2, 1, "230101"), (1, 2, "990101"), (3, 3), (1, None), (1, 3), (2, 1)),
        [(1, 2, 1, "230101", None, 3), (5, 1, 3, None, None, 1)],
    ),
    # Rejected: an existing ID, an existing pair, a self-loop, a line reusing its ID, and a duplicate pair in the batch.
    "merge_friendships": Example(
        friends((1, 2))
        | {
            "friendship_lines": numbered_lines(
                ["1,5,6,,", "2,2,1,,", "3,4,4,,", "3,4,5,,", "9,7,6,,", "8,6,7,,"]
            )
        },
        [(1, 1, 2, None, None, False), (9, 7, 6, None, None, True)],
    ),
    "friendship_growth": Example(
        friends(
            (1, 2, "991231"),
            (2, 1, "230101"),
            (1, 3, "229"),
            (2, 3, "000201"),
            (4, 5, "010229"),
        ),
        [(date(1999, 12, 1), 1, 2, 1, 2, 1.0), (date(2000, 2, 1), 2, 1, 3, 3, 2.0)],
    ),
    # Three edges, with four endpoints of nationality A and two of nationality B.
    "nationality_ties": Example(
        THREE_PROFILES | KITE_GRAPH, [("A", "A", 1, 0.75), ("A", "B", 2, 1.5)]
    ),
    "friendship_upkeep": Example(
        KITE_GRAPH
        | make_visits(
            (1, 2, MINUTES_PER_QUARTER),
            (2, 1, 1),
            (3, 1, 1),
            (1, 3, MINUTES_PER_QUARTER + 1),
            (2, 3, None),
            (1, 4, 1),
        ),
        [(1, 2, 1, 1, "mutual"), (1, 3, 1, 1, "one_way"), (2, 3, 1, 0, "faded")]
        + [(3, 4, 0, 0, "never"), (8, 9, 0, 0, "never")],
    ),
    "unconfirmed_friend_adds": Example(
        KITE_GRAPH
        | make_visits(
            *[
                (*pair, 7, BEFRIENDED)
                for pair in [(4, 3), (4, 4), (1, 1), (1, None), (1, 4)]
            ],
            (1, 4, 7),
        ),
        [(3, 1, 1, 7), (4, 1, None, 7), (5, 1, 4, 7)],
    ),
    "page_traffic_sources": Example(
        KITE_GRAPH
        | make_visits(
            *[(visitor, 4, 1) for visitor in (None, 4, 3, 3, 1, 2, 2, 8, 77)],
            (1, 77, 1),
        ),
        [(4, 1, 1, 2, 3, 2), (77, 0, 0, 0, 0, 1)],
    ),
    "popular_among_friends": Example(
        KITE_GRAPH,
        [
            (1, 2, 2.5, 1, False),
            (2, 2, 2.5, 1, False),
            (3, 3, 5 / 3, 0, True),
            (4, 1, 3.0, 1, False),
        ]
        + [(8, 1, 1.0, 0, False), (9, 1, 1.0, 0, False)],
    ),
    "mutual_friends": Example(
        KITE_GRAPH,
        [
            (1, 2, 1, 1.0),
            (1, 3, 1, 0.5),
            (2, 3, 1, 0.5),
            (3, 4, 0, 0.0),
            (8, 9, 0, None),
        ],
    ),
    "clustering_coefficients": Example(
        KITE_GRAPH,
        [
            (1, 2, 1, 1.0),
            (2, 2, 1, 1.0),
            (3, 3, 1, 1 / 3),
            (4, 1, 0, 0.0),
            (8, 1, 0, 0.0),
            (9, 1, 0, 0.0),
        ],
    ),
    # Users 1 and 2 have identical friend sets. Jaccard similarity to them is exactly 0.5 for user 3 and lower for user 4.
    "duplicate_accounts": Example(
        THREE_PROFILES
        | friends(
            *[
                (user, friend)
                for user, start in [(1, 10), (2, 10), (3, 12), (4, 15)]
                for friend in range(start, start + 6)
            ]
        ),
        [(1, "P1", 1, 3, True), (2, "P2", 1, 3, False), (3, "P3", 1, 3, False)],
    ),
    # The six user IDs in KITE_GRAPH occur 15 times in total, so the popularity threshold is 3.
    "user_overview": Example(
        make_profiles(*[("A", "x")] * 5)
        | KITE_GRAPH
        | make_visits(
            (1, 2, MINUTES_PER_QUARTER),
            (1, 2, None),
            (2, None, MINUTES_PER_QUARTER + 1),
            (4, 4, 9),
        ),
        [
            (1, 4, 2, 1, MINUTES_PER_QUARTER, 0, 1, False, True),
            (2, 3, 1, 0, MINUTES_PER_QUARTER + 1, 2, 2, True, True),
            (3, 3, 0, 0, None, 0, 3, False, True),
            (4, 3, 1, 1, 9, 1, 1, False, True),
            (5, 0, 0, 0, None, 0, 0, False, False),
        ],
    ),
    "outdated_pages": Example(
        THREE_PROFILES
        | make_visits(
            (1, 2, MINUTES_PER_QUARTER),
            (2, 3, MINUTES_PER_QUARTER + 1),
            (8, 2, 1),
            (8, 2, 2),
            (None, 2, 1),
            (3, 2, None),
        ),
        [(2, "P2", MINUTES_PER_QUARTER + 1, 2), (3, "P3", None, 0)],
    ),
    "hobby_type_lookup": Example(
        THREE_PROFILES
        | {"hobby_list": [("x", "b"), ("x", "Z"), ("x", "b"), ("Y", "c")]},
        [(1, "x", "Z", 2), (2, "y", "Unknown", 0), (3, None, "Unknown", 0)],
    ),
    "top_hobbies_per_nationality": Example(
        make_profiles(
            *[("A", hobby) for hobby in ("z", "z", "a", "B", None)], (None, "z")
        ),
        [("A", 1, "z", 2, 0.5), ("A", 2, "B", 1, 0.25)],
        {"k": 2},
    ),
    "flag_self_references": Example(
        friends((1, 1), (None, None)) | make_visits((1, 2, 5)),
        [
            ("friendships", 1, 1, 1, True),
            ("friendships", 2, None, None, None),
            ("access_log", 1, 1, 2, False),
        ],
    ),
    "table_audit": Example(
        {
            "profiles": [
                (1, "P1", "A", 50, "x"),
                (2, "P2", "a", 51, None),
                (3, "P3", "A", 0, "x "),
            ],
            "access_log": [(1, 1, 1, VIEWED, 1_000_000)] * 2
            + [(2, None, 9, VIEWED, 0)],
            "nationality_list": [("A",)],
            "hobby_list": [("x", "b"), ("x", "c")],
        }
        | KITE_GRAPH,
        [
            (table_name, check, failed_count, row_count)
            for table_name, row_count, checks in [
                (
                    "profiles",
                    3,
                    dict(
                        null_field=1,
                        bad_country_code=2,
                        unknown_nationality=1,
                        unknown_hobby=1,
                    ),
                ),
                (
                    "friendships",
                    8,
                    dict(
                        null_field=8,
                        self_reference=1,
                        unknown_person=3,
                        repeated_pair=1,
                    ),
                ),
                (
                    "access_log",
                    3,
                    dict(
                        null_field=1,
                        self_reference=2,
                        unknown_person=1,
                        repeated_id=1,
                        bad_time=1,
                    ),
                ),
            ]
            for check, failed_count in checks.items()
        ],
    ),
    # User 2's latest action is on user 1's own page, so it is excluded from user 1's feed.
    "friend_activity_feed": Example(
        friends((1, 2), (1, 3), (1, 4), (2, 5))
        | make_visits(
            (2, 1, 1, LIKED),
            (3, 7, 5, NOTED),
            (2, 7, 5, LIKED),
            (4, 7, 99, LIKED),
            (4, 8, 5, LIKED),
            (3, 6, 1),
        ),
        [(1, 1, 7, 2, 5, 3), (5, 1, 1, 2, 1, 1)],
        {"k": 1},
    ),
    # Users 2 and 3 like in the same minute. User 4 follows both exactly at the time limit; user 5 misses it by a minute.
    "like_cascades": Example(
        friends((1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 5))
        | make_visits(
            *[
                (visitor, 9, time, LIKED)
                for visitor, time in [
                    (1, 100),
                    (1, 1),
                    (2, 99),
                    (3, 99),
                    (4, 89),
                    (5, 78),
                ]
            ]
        ),
        [
            (9, 1, 100, None, 1, 0, 4),
            (9, 2, 99, 1, 1, 1, 4),
            (9, 3, 99, 1, 1, 1, 4),
            (9, 4, 89, 2, 1, 2, 4),
        ]
        + [(9, 5, 78, None, 5, 0, 1)],
        {"limit": 10},
    ),
    # Each stream receives its rows in two micro-batches, split at the midpoint.
    "stream_access_ingest": Example(
        {
            "access_lines": numbered_lines(
                ["1,2,3,x,4", "2,,,,", "broken", "01,2,3,x,04", "2,,,,", "1,2,3,X,4"]
            )
        },
        [(1, 2, 3, "x", 4), (1, 2, 3, "X", 4), (2, None, None, None, None)],
    ),
    "stream_top_pages": Example(
        THREE_PROFILES
        | make_visits(*[(None, page, None) for page in (3, 3, 9, 9, 2, 2, 9, None)]),
        [(2, 2, 2, "P2", "A")],
        {"k": 2},
    ),
    "stream_access_summary": Example(
        make_visits(
            (1, 5, 1), (1, 5, 2), (2, None, 1), (1, 5, 3), (1, 6, None), (None, 5, 1)
        ),
        [(1, 4, 2), (2, 1, 0)],
    ),
    # User 1 is popular after the first batch, but not once the mean reaches 2.
    "stream_popular_users": Example(
        friends((1, 2), (1, 3), (4, 4), (4, 4)),
        [(1, 2, False), (2, 1, False), (3, 1, False), (4, 4, True)],
    ),
    "stream_unvisited_friends": Example(
        friends((1, 2), (5, 5), (3, 4), (6, None))
        | make_visits((3, 4, None), (1, 2, 7)),
        [(2, 1), (4, 3), (5, 5)],
    ),
    "stream_nationality_counts": Example(
        THREE_PROFILES
        | {
            "profile_lines": [
                (9, "f", "3,,,,"),
                (8, "f", "7,,A,,"),
                (1, "f", "3,,C,,"),
                (10, "f", "1,,C,x,"),
            ]
        },
        [("A", 3), (None, 1)],
    ),
    "stream_traffic_windows": Example(
        THREE_PROFILES
        | make_visits((1, 9, 359, REPORTED), (1, 9, None), (2, 9, 360), (8, 9, 0)),
        [
            (-1080, "A", 1, 1),
            (-720, "A", 2, 1),
            (-360, "A", 2, 1),
            (0, "A", 2, 1),
            (360, "A", 1, 0),
        ]
        + [(start, None, 1, 0) for start in (-1080, -720, -360, 0)],
    ),
}


def run(spark, name, folder):
    tables, _, options = EXAMPLES[name]
    inputs = {
        table_name: table(spark, table_name, tables.get(table_name, []))
        for table_name in TABLES
    }
    stream_sources = [
        FileStreamSource(spark, folder, table_name)
        for table_name in tables
        if name.startswith("stream_") and table_name != "profiles"
    ]
    inputs |= {
        "graph": FriendGraph.of(inputs["friendships"]),
        "store": str(folder),
        "folder": str(folder / "job"),
    }
    inputs |= {source.name: source.stream for source in stream_sources}
    input_names = inputs.keys() & inspect.signature(JOBS[name]).parameters
    job = JOBS[name](**{key: inputs[key] for key in input_names}, **options)
    if not stream_sources:
        return to_multiset(job)
    for batch_index in range(2):
        for source in stream_sources:
            rows = tables[source.name]
            source.deliver(
                rows[len(rows) // 2 :] if batch_index else rows[: len(rows) // 2]
            )
        job.catch_up(state_partitions=2)
    return to_multiset(job.read())


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    job_names = [case["name"] for case in selected_cases(request, test_worked_example)]
    return run_concurrently(
        {
            name: partial(run, spark, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert results[name].result() == to_multiset(EXAMPLES[name].expected)

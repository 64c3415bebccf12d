"""Test repeated, incremental and interrupted loads. All input lines, valid and malformed, are synthetic."""

import os
import random
from itertools import groupby

import pytest

from kithlens.loads import friendships, intake, profiles, releases, visits
from kithlens.sources.incoming import validate_lines, select_valid_lines
from kithlens.sources.tables import load_tables
from kithlens.storage import versions
from tests.support import (
    to_multiset,
    configured,
    force_multiple_partitions,
    numbered_lines,
    table,
)

# Load name -> (load function, base tables, input feed).
LOADS = {
    "profile_history": (profiles.load_profile_history, ["profiles"], "profile_lines"),
    "merge_friendships": (
        friendships.merge_friendships,
        ["friendships"],
        "friendship_lines",
    ),
    "append_access_log": (visits.append_access_log, ["access_log"], "access_lines"),
    "refresh_access_summary": (
        visits.refresh_access_summary,
        ["profiles", "access_log"],
        "access_lines",
    ),
}


def lines(spark, raw_lines, first_id=1):
    return table(spark, "access_lines", numbered_lines(raw_lines, first_id))


def inject_commit_failure(monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    monkeypatch.setattr(versions, "touch", fail_commit)


def test_upsert_is_idempotent_atomic_and_ignores_stale_lines(
    spark, tmp_path, monkeypatch
):
    existing_df = table(
        spark,
        "profiles",
        [(1, "Ann", "Welsh", 1, "Chess"), (2, "Bo", None, None, None)],
    )

    def upsert(raw_lines, first_id):
        rows = profiles.upsert_profiles(
            existing_df, lines(spark, raw_lines, first_id), str(tmp_path)
        ).collect()
        return {row.id: (row.name, row.outcome) for row in rows}

    first_batch = [
        "1,Anne,Welsh,1,Chess",
        "1,,Welsh,1,Chess",
        "2,Bo,,,",
        "3,Cy,,,",
        "broken",
    ]
    assert upsert(first_batch, 10) == {
        1: (None, "updated"),
        2: ("Bo", "unchanged"),
        3: ("Cy", "inserted"),
    }
    unchanged = {1: (None, "unchanged"), 2: ("Bo", "unchanged"), 3: ("Cy", "unchanged")}
    inject_commit_failure(monkeypatch)
    assert upsert(first_batch, 10) == unchanged
    with pytest.raises(InterruptedError):
        upsert(["2,Bob,,,", "3,Cyril,,,"], 20)
    assert upsert(["1,Old,,,"], 1) == unchanged
    monkeypatch.undo()
    assert upsert(["2,Bob,,,"], 20) == unchanged | {2: ("Bob", "updated")}


def test_interrupted_summary_refresh_preserves_previous_totals(
    spark, village, tmp_path, monkeypatch
):
    def refresh(raw_lines):
        tables = village.profiles, village.access_log, lines(spark, raw_lines)
        return tuple(
            visits.refresh_access_summary(*tables, str(tmp_path))
            .filter("id = 1")
            .first()
        )

    new_lines = ["20,1,2,just viewed,5", "21,1,9,just viewed,5"]
    assert refresh([]) == (1, 3, 2, 0)
    inject_commit_failure(monkeypatch)
    with pytest.raises(InterruptedError):
        refresh(new_lines)
    monkeypatch.undo()
    assert refresh([]) == (1, 3, 2, 0)
    assert refresh(new_lines) == (1, 5, 3, 2)


def test_append_writes_only_affected_partitions_and_ignores_uncommitted_output(
    spark, village, tmp_path
):
    visits_dir = tmp_path / "visits"
    stored_df = visits.append_access_log(
        village.access_log, lines(spark, ["20,1,2,x,5"]), str(tmp_path)
    )
    files_before = set(visits_dir.glob("period=*/*.parquet"))
    orphaned_task_dir = (
        visits_dir / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    stored_df.filter("added").replace(20, 21, "access_id").write.partitionBy(
        "period"
    ).parquet(str(orphaned_task_dir))

    late_lines_df = lines(spark, ["20,1,2,x,5", "21,1,2,x,5", "22,1,2,x,950000"])
    stored_df = visits.append_access_log(
        village.access_log, late_lines_df, str(tmp_path)
    )
    files_after = set(visits_dir.glob("period=*/*.parquet"))
    assert sorted(row.access_id for row in stored_df.collect()) == [
        *range(1, 9),
        20,
        21,
        22,
    ]
    assert files_before <= files_after
    assert {path.parent.name for path in files_after - files_before} == {
        "period=0",
        "period=21",
    }


def test_frequently_updated_profile_history_is_correct_across_partitions(spark):
    rng = random.Random(3)
    names = [
        name for _ in range(12) for name in [rng.choice("AB")] * rng.choice([1, 2, 60])
    ]
    changes_df = select_valid_lines(
        validate_lines(
            lines(spark, [f"1,{name},,," for name in names]), "profile_lines"
        )
    )
    entries = [(None, names[0]), *enumerate(names, 1)]
    version_starts = [
        next(run) for _, run in groupby(entries, key=lambda entry: entry[1])
    ]
    version_ends = [line_id for line_id, _ in version_starts[1:]] + [None]
    with force_multiple_partitions(spark):
        history_df = profiles.profile_history(
            table(spark, "profiles", [(1, names[0], None, None, None)]), changes_df
        )
        actual = to_multiset(
            history_df.select("version", "from_line", "name", "to_line")
        )
    assert actual == to_multiset(
        (version, *start, end)
        for version, (start, end) in enumerate(zip(version_starts, version_ends), 1)
    )


def test_valid_and_rejected_lines_are_counted_per_file(spark, tmp_path):
    access_lines_df = table(
        spark,
        "access_lines",
        [(1, "a.csv", "1,2,3,x,4"), (2, "a.csv", ""), (3, "b.csv", "2,2,3,x,4")],
    )
    intake.quarantine_bad_lines(
        lines(spark, [None, None]), lines(spark, []), access_lines_df, str(tmp_path)
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "file_counts"))
    ) == to_multiset(
        [
            ("profile_lines", "new.csv", 0, 2),
            ("access_lines", "a.csv", 1, 1),
            ("access_lines", "b.csv", 1, 0),
        ]
    )


def test_files_are_ingested_once_with_sequential_line_ids(spark, tmp_path):
    inbox, expected = tmp_path / "inbox", []
    inbox.mkdir()
    for batch in (["z 1+.csv", "y.csv"], ["x.csv"]):
        for filename in batch:
            raw_lines = [f"{filename},{i % 7}" if i % 9 else "" for i in range(300)]
            (inbox / filename).write_text("\n".join(raw_lines) + "\n")
            os.utime(inbox / filename, (0, 1000 + len(expected)))
            expected += numbered_lines(raw_lines, len(expected) + 1, filename)
        with force_multiple_partitions(spark), configured(
            spark, {"spark.sql.files.maxPartitionBytes": "1k"}
        ):
            assert to_multiset(
                intake.receive_files(spark, str(inbox), str(tmp_path / "lines"))
            ) == to_multiset(expected)


def test_incremental_loads_store_only_changed_rows(spark, small_dir, tmp_path):
    profiles_df, access_log_df = load_tables(spark, small_dir, "profiles", "access_log")
    user_id = profiles_df.first().id
    base_row_counts = []
    for batch_id in range(1, 4):
        profiles.upsert_profiles(
            profiles_df,
            lines(spark, [f"{user_id},Name {batch_id},,,"], batch_id),
            f"{tmp_path}/a",
        )
        profiles.load_profile_history(
            profiles_df,
            lines(spark, [f"{-batch_id},New,,,"], batch_id),
            f"{tmp_path}/b",
        )
        visits.refresh_access_summary(
            profiles_df,
            access_log_df,
            lines(spark, [f"{-batch_id},{user_id},,,"], batch_id),
            f"{tmp_path}/c",
        )
        store_globs = ("a/profiles/0*", "b/history/0*", "c/summary/0*/totals")
        base_row_counts.append(
            [
                spark.read.parquet(f"{tmp_path}/{store_glob}").count() - batch_id
                for store_glob in store_globs
            ]
        )
    assert base_row_counts[0] == base_row_counts[1] == base_row_counts[2]


def test_release_is_atomic_and_lists_changed_report_lines(
    spark, village, tmp_path, monkeypatch
):
    network = village._replace(
        access_log=village.access_log.union(village.access_log.filter("access_id = 4"))
    )

    def load(*feeds, first_id=10):
        feeds = [lines(spark, raw_lines, first_id) for raw_lines in feeds]
        return to_multiset(
            releases.load_and_report_changes(network, *feeds, str(tmp_path))
        )

    feeds = (
        ["10,Ed Moss,American,50,Golf", "broken"],
        ["6,2,1,,", "7,10,5,,"],
        ["9,3,1,x,5", "1,9,9,x,5"],
    )
    removed_lines = {
        "nationality_counts": ["American\t2", "Welsh\t2"],
        "friend_counts": ["Di Shah\t1", "Ed Moss\t0"],
        "access_summary": [
            "Ann Lee\tTotal: 2 , Distinct: 1",
            "Bo Diaz\tTotal: 2 , Distinct: 1",
        ],
        "unvisited_friends": ["3\t1"],
        "inactive_users": ["3\tAnn Lee"],
    }
    added_lines = {
        "profiles_by_nationality": ["Ed Moss\tGolf"],
        "nationality_counts": ["American\t3", "Welsh\t1"],
        "friend_counts": ["Di Shah\t2", "Ed Moss\t1"],
        "access_summary": ["Bo Diaz\tTotal: 1 , Distinct: 1"],
        "unvisited_friends": ["5\t10", "10\t5"],
    }
    expected = [
        (report, line, 1, 0)
        for report in removed_lines
        for line in removed_lines[report]
    ]
    expected += [
        (report, line, 0, 1) for report in added_lines for line in added_lines[report]
    ]
    assert load(*feeds) == to_multiset(
        [*expected, ("access_summary", "Ann Lee\tTotal: 3 , Distinct: 2", 1, 2)]
    )
    _, published_reports = releases.latest_release(spark, str(tmp_path))
    inject_commit_failure(monkeypatch)
    assert not load(["10,Old,,,"], *feeds[1:], first_id=1)
    with pytest.raises(InterruptedError):
        load([], [], ["10,5,4,x,5"])
    tables, reports = releases.latest_release(spark, str(tmp_path))
    assert ([df.count() for df in tables], reports) == ([6, 6, 9], published_reports)

"""Tests for the standard reports, on small hand-checkable tables and as file-based jobs."""

import pytest
from pyspark.errors import PySparkException

from kithlens.plans import extracts, report_jobs, reports
from kithlens.sources.delimited import REPLACED_DIR
from kithlens.sources.tables import create_local_dataframe
from kithlens.storage.folders import SUCCESS_MARKER
from tests.support import (
    to_multiset,
    configured,
    get_executed_plan,
    force_multiple_partitions,
    shuffle_totals,
    table,
    read_output_lines,
)

EXPECTED_LINES = {
    "profiles_by_nationality": ["Ann Lee\tChess", "Ann Lee\tChess"],
    "top_pages": [
        "1\tAnn Lee\tAmerican",
        "2\tBo Diaz\tWelsh",
        "3\tAnn Lee\tAmerican",
        "4\tCy Park\tamerican",
    ],
    "nationality_counts": ["American\t2", "Welsh\t2", "Welsh \t1", "american\t1"],
    "friend_counts": [
        "Ann Lee\t2",
        "Ann Lee\t3",
        "Bo Diaz\t2",
        "Cy Park\t2",
        "Di Shah\t1",
        "Ed Moss\t0",
    ],
    "access_summary": [
        "Ann Lee\tTotal: 2 , Distinct: 1",
        "Ann Lee\tTotal: 3 , Distinct: 2",
        "Bo Diaz\tTotal: 1 , Distinct: 1",
        "Cy Park\tTotal: 2 , Distinct: 2",
        "Di Shah\tTotal: 0 , Distinct: 0",
        "Ed Moss\tTotal: 0 , Distinct: 0",
    ],
    "unvisited_friends": ["1\t4", "2\t3", "3\t1", "3\t2", "4\t1", "4\t5", "5\t4"],
    "inactive_users": ["3\tAnn Lee", "4\tCy Park"],
    "popular_users": ["1"],
}


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def files(village, tmp_path):
    paths = {}
    for name, df in village._asdict().items():
        path = tmp_path / f"{name}.csv"
        path.write_text(
            "".join(",".join(map(str, row)) + "\r\n" for row in df.collect())
        )
        paths[name] = str(path)
    return paths


def test_top_pages_counts_unmatched_pages_toward_k_and_breaks_ties_by_lowest_id(
    village,
):
    assert ids(reports.top_pages(village.profiles, village.access_log, k=3)) == [1, 2]


def test_inactive_users_includes_never_active_users_only_when_requested(village):
    assert ids(reports.inactive_users(village.profiles, village.access_log)) == [3, 4]
    assert ids(
        reports.inactive_users(
            village.profiles, village.access_log, include_never_active=True
        )
    ) == [3, 4, 5, 10]


def test_duplicate_edges_and_self_loops_are_counted_but_listed_once(spark, village):
    extra_edges = table(
        spark,
        "friendships",
        [(6, 2, 1, "010101", "Friend"), (7, 5, 5, "010101", "Other")],
    )
    friendships = village.friendships.union(extra_edges)
    counts = reports.friend_counts(village.profiles, friendships)
    assert {row.id: row.friend_count for row in counts.collect()} == {
        1: 4,
        2: 3,
        3: 2,
        4: 2,
        5: 3,
        10: 0,
    }
    assert ids(reports.popular_users(friendships)) == [1, 2, 5]
    assert to_multiset(reports.mean_friend_count(friendships)) == to_multiset(
        [(14, 5, 2.8, 2)]
    )
    baseline = to_multiset(
        reports.unvisited_friends(village.friendships, village.access_log)
    )
    assert to_multiset(
        reports.unvisited_friends(friendships, village.access_log)
    ) == baseline + to_multiset([(5, 5)])


def test_distinct_pages_do_not_depend_on_partitioning(village):
    coalesced_df = village.access_log.coalesce(1)
    repartitioned_df = village.access_log.repartition(7, "access_id")
    assert to_multiset(
        reports.access_summary(village.profiles, coalesced_df)
    ) == to_multiset(reports.access_summary(village.profiles, repartitioned_df))


def test_rejects_unknown_join_strategy(village):
    with pytest.raises(ValueError, match="strategy"):
        reports.friend_counts(village.profiles, village.friendships, "nested")


@pytest.mark.parametrize("name", EXPECTED_LINES)
def test_job_writes_report_and_fails_if_output_exists(spark, files, tmp_path, name):
    job = getattr(report_jobs, f"write_{name}")
    output = tmp_path / "report"
    inputs = {
        table_name: files[table_name] for table_name in report_jobs.REPORTS[name].reads
    }
    assert job(spark, **inputs, output=str(output)).count() == len(EXPECTED_LINES[name])
    with pytest.raises(FileExistsError):
        job(spark, **inputs, output=str(output))
    assert sorted(read_output_lines(output)) == EXPECTED_LINES[name]


def test_report_validates_only_required_fields(spark, tmp_path):
    # Synthetic malformed lines: an invalid id, a missing hobby, and an extra field.
    profiles_path = tmp_path / "profiles.csv"
    profiles_path.write_text(
        "x,Ann,American,7,Chess\n2,Bo,Welsh\n3,Cy,Welsh,7,Chess,more\n"
    )
    counts = report_jobs.write_nationality_counts(
        spark, str(profiles_path), str(tmp_path / "counts")
    )
    assert to_multiset(counts) == to_multiset([("American", 1), ("Welsh", 2)])
    with pytest.raises(
        PySparkException, match="wrong number of fields in line: 2,Bo,Welsh"
    ):
        report_jobs.write_profiles_by_nationality(
            spark, str(profiles_path), str(tmp_path / "hobbies")
        )
    assert not (tmp_path / "hobbies").exists()


def test_failed_run_resumes_without_rewriting_completed_reports(spark, files, tmp_path):
    output = tmp_path / "reports"
    friendships_path = tmp_path / "friendships.csv"
    valid_csv = friendships_path.read_text()
    # Append a deliberately malformed line.
    friendships_path.write_text(valid_csv + "6,1,two,010101,Friend\n")
    with pytest.raises(PySparkException, match="malformed person_b"):
        report_jobs.run_all_reports(spark, **files, output=str(output))
    completed_files = set(output.glob("[a-z]*/part-*"))
    failed_reports = {"friend_counts", "unvisited_friends", "popular_users"}
    assert {
        folder.name for folder in output.iterdir()
    } == EXPECTED_LINES.keys() - failed_reports

    friendships_path.write_text(valid_csv)
    for _ in range(2):
        manifest = report_jobs.run_all_reports(spark, **files, output=str(output))
        assert to_multiset(manifest) == to_multiset(
            (name, len(lines)) for name, lines in EXPECTED_LINES.items()
        )
    assert completed_files <= set(output.glob("*/part-*"))
    assert {
        name: sorted(read_output_lines(output / name)) for name in EXPECTED_LINES
    } == EXPECTED_LINES


def test_partial_report_is_backed_up_and_rewritten(spark, files, tmp_path):
    output = tmp_path / "reports"
    (output / "friend_counts").mkdir(parents=True)
    (output / "friend_counts" / "part-00007.txt").write_text("Ann Lee\t2\n")
    (output / "friend_counts" / "_SUCCESS").touch()
    manifest = report_jobs.run_all_reports(spark, **files, output=str(output))
    assert to_multiset(manifest) == to_multiset(
        (name, len(lines)) for name, lines in EXPECTED_LINES.items()
    )
    assert {
        name: sorted(read_output_lines(output / name)) for name in EXPECTED_LINES
    } == EXPECTED_LINES
    assert [read_output_lines(folder) for folder in output.glob("_*")] == [
        ["Ann Lee\t2"]
    ]


def test_purge_rewrites_partially_written_table(village, tmp_path):
    village.profiles.limit(1).write.parquet(str(tmp_path / "profiles.parquet"))
    assert ids(extracts.purge_inactive_users(village, str(tmp_path)).profiles) == [
        1,
        2,
        5,
        10,
    ]


def test_embedded_tab_is_replaced_with_space_and_original_row_is_saved(spark, tmp_path):
    profiles_path = tmp_path / "profiles.csv"
    output = tmp_path / "report"
    people = [("Ann\tZed", "Chess"), ("Ann Lee", ""), ("", "Go"), ("Ann Lee", "A")]
    profiles_path.write_text(
        "".join(
            f"{i},{name},American,7,{hobby}\n" for i, (name, hobby) in enumerate(people)
        )
    )
    result_df = report_jobs.write_profiles_by_nationality(
        spark, str(profiles_path), str(output), in_order=True
    )
    assert ("Ann\tZed", "Chess") in to_multiset(result_df)
    assert read_output_lines(output) == [
        "\tGo",
        "Ann Lee\t",
        "Ann Lee\tA",
        "Ann Zed\tChess",
    ]
    assert to_multiset(spark.read.parquet(str(output / REPLACED_DIR))) == to_multiset(
        [("Ann\tZed", "Chess")]
    )


def test_sorted_reports_are_ordered_by_key_across_part_files(spark, files, tmp_path):
    # Line indices in lexicographic id order: 1, 10, 2, 3, 4, 5.
    sorted_indices = [1, 5, 2, 0, 3, 4]
    expected = EXPECTED_LINES | {
        name: [EXPECTED_LINES[name][i] for i in sorted_indices]
        for name in ("friend_counts", "access_summary")
    }
    with force_multiple_partitions(spark):
        rows = to_multiset(
            report_jobs.write_sorted_reports(
                spark, **files, output=str(tmp_path / "reports")
            )
        )
    assert len(list(tmp_path.glob("reports/friend_counts/part-*"))) > 1
    assert {
        name: read_output_lines(tmp_path / "reports" / name) for name in EXPECTED_LINES
    } == expected
    assert rows == to_multiset(
        (name, *line)
        for name, lines in expected.items()
        for line in enumerate(lines, 1)
    )


def test_lines_are_numbered_across_files_and_blocks_without_being_shuffled(
    spark, files, tmp_path
):
    # Synthetic completed reports covering duplicate and blank lines, an empty part file, and empty reports.
    sample_lines = [f"{-i % 7}\t{i % 5}" if i % 9 else "" for i in range(6000)]
    parts = {
        "unvisited_friends": [
            sample_lines[:10],
            sample_lines[10:5000],
            [],
            sample_lines[5000:],
        ],
        "top_pages": [sample_lines[:3], sample_lines[:3]],
    }
    for name in EXPECTED_LINES:
        folder = tmp_path / "reports" / name
        folder.mkdir(parents=True)
        (folder / SUCCESS_MARKER).touch()
        for part_index, lines in enumerate(parts.get(name, [[]])):
            (folder / f"part-{part_index:05d}.txt").write_text(
                "".join(f"{line}\n" for line in lines)
            )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        with force_multiple_partitions(spark), shuffle_totals(spark) as metrics:
            rows = to_multiset(
                report_jobs.write_sorted_reports(
                    spark, **files, output=str(tmp_path / "reports")
                )
            )
    assert rows == to_multiset(
        (name, *line)
        for name, lines in parts.items()
        for line in enumerate(sum(lines, []), 1)
    )
    assert metrics["rows"] < len(sample_lines) / 10
    # Four scans: one each for the manifest, materialization, block sizes and the result.
    assert metrics["read"] < 4.1 * len(sample_lines)


def test_pairs_sort_in_line_order_without_formatting_lines(spark):
    user_ids = [None, -10, -1, 0, 1, 10, 100, 2, 2]
    pairs = [(user, friend) for user in user_ids for friend in user_ids]
    df = create_local_dataframe(spark, pairs, "user_id bigint, friend_id bigint")
    sorted_df = df.orderBy(*report_jobs.REPORTS["unvisited_friends"].order(df.schema))
    expected = sorted(
        pairs,
        key=lambda pair: "\t".join(
            "" if value is None else str(value) for value in pair
        ),
    )
    assert [tuple(row) for row in sorted_df.collect()] == expected
    assert "replace" not in get_executed_plan(sorted_df)

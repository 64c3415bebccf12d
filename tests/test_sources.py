"""Tests for delimited files, vocabularies and full-network extracts. All edge-case and malformed data is synthetic."""

import pytest
from pyspark.errors import PySparkException

from kithlens.model import BASE_TABLES
from kithlens.plans import extracts, people
from kithlens.plans.extracts import Network
from kithlens.sources.delimited import read_result_tsv, read_table_csv, write_result_tsv
from kithlens.sources.tables import load_table, create_local_dataframe
from kithlens.sources.vocabulary import read_vocabulary, write_vocabulary
from tests.support import (
    to_multiset,
    force_multiple_partitions,
    read_rows,
    table,
    read_output_lines,
)


def test_csv_round_trip_is_lossless(spark, odd_dir, tmp_path):
    row_counts = extracts.export_tables_csv(
        Network.load(spark, odd_dir), str(tmp_path / "files")
    )
    paths = {name: str(tmp_path / "files" / name) for name in BASE_TABLES}
    extracts.import_tables_csv(spark, **paths, output=str(tmp_path / "data"))
    for name in BASE_TABLES:
        rows = read_rows(odd_dir, name)
        assert row_counts[name] == (len(rows), 0)
        assert to_multiset(
            load_table(spark, str(tmp_path / "data"), name)
        ) == to_multiset(rows)
    with pytest.raises(FileExistsError):
        extracts.export_tables_csv(
            Network.load(spark, odd_dir), str(tmp_path / "files")
        )


def test_export_quarantines_rows_with_embedded_delimiters_or_line_breaks(
    spark, village, tmp_path
):
    invalid_rows = [
        (2, "Lee, Ann", None, 1, None),
        (3, None, "a\nb", 1, None),
        (4, None, None, 1, "a\rb"),
    ]
    profiles = table(
        spark, "profiles", [(1, "tab\tis fine", None, None, None), *invalid_rows]
    )
    row_counts = extracts.export_tables_csv(
        village._replace(profiles=profiles), str(tmp_path / "out")
    )
    assert row_counts["profiles"] == (1, 3)
    assert read_output_lines(tmp_path / "out" / "profiles") == ["1,tab\tis fine,,,"]
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out" / "rejected" / "profiles"))
    ) == to_multiset(invalid_rows)


def test_tsv_write_fails_on_embedded_tab_and_leaves_no_output(spark, tmp_path):
    df = create_local_dataframe(
        spark, [("fine", 1), ("not\tfine", 2)], "name string, n bigint"
    ).repartition(2)
    with pytest.raises(PySparkException, match="separator or line break"):
        write_result_tsv(df, str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()


def test_tsv_round_trip_preserves_mixed_types(spark, tmp_path):
    schema = "name string, n int, share double, flag boolean"
    rows = [
        (' a, "b" ', -1, 1e-9, True),
        (None, None, None, None),
        ("\\N", 0, 2.5e20, False),
    ]
    write_result_tsv(
        create_local_dataframe(spark, rows, schema), str(tmp_path / "result")
    )
    assert to_multiset(
        read_result_tsv(spark, str(tmp_path / "result"), schema)
    ) == to_multiset(rows)


@pytest.mark.parametrize(
    "line", ["", "1,2,3,x", "1,2,3,x,5,6", ",2,3,x,5", "1,+2,3,x,5", f"1,2,{2**63},x,5"]
)
def test_csv_read_fails_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "log.csv").write_text(f"1,2,3,x,5\n{line}\n")
    with pytest.raises(PySparkException, match="in line"):
        read_table_csv(spark, str(tmp_path / "log.csv"), "access_log").filter(
            "access_type = 'y'"
        ).collect()


@pytest.mark.parametrize("line", ["1", "1\t", "1\t2\t3", "1\t2.0"])
def test_join_saved_counts_fails_on_malformed_line(village, tmp_path, line):
    for name in people.SAVED_COUNTS:
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0").write_text("2\t5\n")
    (tmp_path / "friend_count" / "part-1").write_text(f"{line}\n")
    with pytest.raises(PySparkException, match="in line"):
        people.join_saved_counts(village.profiles, str(tmp_path)).collect()


def test_vocabulary_selects_column_by_header_and_preserves_duplicates_and_whitespace(
    spark, tmp_path
):
    path = tmp_path / "hobbies.csv"
    path.write_text(
        'Type,Hobby-name\nx,Chess \ny,Chess \nx,"Say ""hi"", wave"\nx,#a\\\u00a0b\n',
        encoding="utf-8",
    )
    expected = [("Chess ",), ("Chess ",), ('Say "hi", wave',), ("#a\\\u00a0b",)]
    vocabulary_df = read_vocabulary(spark, str(path), "Hobby-name")
    assert to_multiset(vocabulary_df) == to_multiset(expected)
    write_vocabulary(vocabulary_df.repartition(2), str(tmp_path / "copy"))
    assert to_multiset(
        read_vocabulary(spark, str(tmp_path / "copy"), "entry")
    ) == to_multiset(expected)
    with pytest.raises(ValueError, match="no column 'Hobby'"):
        read_vocabulary(spark, str(path), "Hobby")


def test_directory_files_are_sorted_lexicographically_by_id(spark, odd_dir, tmp_path):
    with force_multiple_partitions(spark):
        people.write_directory(
            load_table(spark, odd_dir, "profiles"), str(tmp_path / "directory")
        )
    assert len(list((tmp_path / "directory").glob("part-*"))) > 1
    expected = sorted(read_rows(odd_dir, "profiles"), key=lambda row: str(row[0]))
    assert read_output_lines(tmp_path / "directory") == [
        f"{row[0]}\t{row[1] or ''}" for row in expected
    ]


def test_sample_is_induced_subgraph_of_sampled_profiles(spark, odd_dir):
    network = Network.load(spark, odd_dir)
    sample = extracts.sample_network(network, 0.5)
    sampled_ids = {row.id for row in sample.profiles.collect()}
    assert abs(len(sampled_ids) - network.profiles.count() / 2) < 30
    for name in ("friendships", "access_log"):
        assert to_multiset(getattr(sample, name)) == to_multiset(
            row for row in read_rows(odd_dir, name) if {row[1], row[2]} <= sampled_ids
        )
    repartitioned = network._replace(profiles=network.profiles.repartition(5))
    assert to_multiset(
        extracts.sample_network(repartitioned, 0.5).profiles
    ) == to_multiset(sample.profiles)
    assert to_multiset(
        extracts.sample_network(network, 0.5, seed=1).profiles
    ) != to_multiset(sample.profiles)


def test_restarted_purge_reuses_saved_ids(spark, village, tmp_path):
    failing_df = village.friendships.repartition(2).filter(
        "assert_true(rel_id < 0) IS NULL"
    )
    with pytest.raises(PySparkException):
        extracts.purge_inactive_users(
            village._replace(friendships=failing_df), str(tmp_path)
        )
    updated_log = village.access_log.union(
        table(spark, "access_log", [(9, 3, 1, "just viewed", 1)])
    )
    remaining = extracts.purge_inactive_users(
        village._replace(access_log=updated_log), str(tmp_path)
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "purged_ids.parquet"))
    ) == to_multiset([(3,), (4,)])
    assert to_multiset(extracts.activity_counts(remaining)) == to_multiset(
        [(1, 1, 2, 1), (2, 1, 1, 2), (5, 0, 0, 0), (10, 0, 0, 0)]
    )

"""Tests for scratch and versioned tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kithlens.session import JOB_DEFAULTS, apply_job_defaults
from kithlens.sources.tables import create_local_dataframe
from kithlens.storage import periods, versions
from kithlens.storage.folders import publishing
from kithlens.storage.scratch import ScratchTable, get_shared_folder
from kithlens.storage.versions import AppendTable, KeyedTable, SnapshotTable
from tests.support import to_multiset, configured


def test_scratch_table_writes_to_shared_folder_and_deletes_previous_data(spark):
    scratch = ScratchTable(spark)
    first_df = scratch.store(spark.range(4), total=F.sum("id"))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert scratch.metrics == {"total": 6}
    assert first_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert scratch.store(first_df.filter("id > 1")).count() == 2
    assert not first_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_job_defaults_do_not_override_explicit_config(spark):
    key = next(iter(JOB_DEFAULTS))
    with configured(spark, {key: "false"}):
        assert apply_job_defaults(spark).conf.get(key) == "false"


def test_version_is_visible_only_after_commit(spark, tmp_path):
    snapshots = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert snapshots.read().count() == 0
    snapshots.replace(spark.range(2))
    with pytest.raises(InterruptedError), snapshots.versions.committing() as folder:
        spark.range(5).write.parquet(folder)
        raise InterruptedError
    assert snapshots.read().count() == 2
    snapshots.replace(spark.range(3))
    assert (snapshots.read().count(), snapshots.read(before=1).count()) == (3, 2)


def test_version_is_committed_at_most_once(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "id bigint")
    for version in (0, 1, 1):
        append_table.append(spark.range(2), version)
    assert append_table.read().count() == 4
    with pytest.raises(FileExistsError), append_table.versions.committing():
        AppendTable(spark, str(tmp_path), "id bigint").append(spark.range(1))


def test_keyed_table_merges_changes_and_expires_only_its_own_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "GRACE_VERSIONS", 1)
    change_batches = [
        {"a": 1, None: 1, "b": None},
        {"b": 2},
        {"a": None},
        {"c": 4},
        {"a": 5, "b": None},
        {None: 6},
        {},
        {},
    ]
    first_writer, second_writer = (
        KeyedTable(spark, str(tmp_path), "key string, n bigint", ["key"], 3)
        for _ in range(2)
    )
    expected = {}
    for version, changes in enumerate(change_batches):
        keyed_table = second_writer if version else first_writer
        rows = [(key, n, n is None) for key, n in changes.items()]
        keyed_table.merge(
            create_local_dataframe(
                spark, rows, "key string, n bigint, removed boolean"
            ),
            version,
        )
        assert to_multiset(keyed_table.read(before=version)) == to_multiset(
            expected.items()
        )
        expected = {key: n for key, n in (expected | changes).items() if n is not None}
    assert to_multiset(second_writer.read()) == to_multiset(expected.items())
    assert to_multiset(
        second_writer.read(
            matching=create_local_dataframe(spark, [(None,), ("b",)], "key string")
        )
    ) == to_multiset([(None, 6)])
    assert list(second_writer.versions.committed()) == [0, 6, 7]


def test_failed_write_removes_staging_dir(spark, tmp_path):
    with pytest.raises(InterruptedError), publishing(
        spark, str(tmp_path / "output")
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []


def test_time_partitioned_table_compacts_and_expires_only_changed_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(periods, "GRACE_VERSIONS", 1)
    change_batches = [
        {1: 1, 2: 1, 15: 1, -3: 1},
        {1: 2},
        {1: None, 2: None},
        {},
        {3: 4},
        {3: 5},
        {15: 6},
    ]
    partitioned_table, expected = (
        periods.TimePartitionedTable(
            spark, str(tmp_path), "at bigint, n bigint", ["at"], "at", 10, 2
        ),
        {},
    )
    for version, changes in enumerate(change_batches):
        rows = [(event_time, n, n is None) for event_time, n in changes.items()]
        rows = create_local_dataframe(
            spark, rows, "at bigint, n bigint, removed boolean"
        )
        partitioned_table.merge(
            rows, version, partitioned_table.periods_near(rows, "at")
        )
        expected = {
            event_time: n
            for event_time, n in (expected | changes).items()
            if n is not None
        }
        assert to_multiset(partitioned_table.read()) == to_multiset(expected.items())
    assert to_multiset(partitioned_table.read(periods=[1])) == to_multiset([(15, 6)])
    remaining_partitions = sorted(
        folder.name.removeprefix("part=") for folder in tmp_path.glob("*/part=*")
    )
    assert remaining_partitions == ["changes_1", "changes_1", "changes_1023", "whole_0"]

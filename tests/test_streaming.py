"""Tests for streaming jobs with out-of-order input across multiple runs, one of which fails after writing."""

import inspect
import random

import pytest

from kithlens.catalog import JOBS
from kithlens.model import TABLES
from kithlens.sources.tables import load_table
from kithlens.storage.periods import TimePartitionedTable
from kithlens.storage.scratch import materialize
from kithlens.streaming import reports, visits
from kithlens.streaming.live import replay_table
from tests.support import (
    FileStreamSource,
    assert_matches_sql,
    to_multiset,
    read_rows,
    shuffle_totals,
    read_reference_sql,
    table,
)

STREAMS = [name for name in JOBS if name.startswith("stream_")]
NUM_BATCHES = 3


def run_with_injected_failure(spark, data_dir, folder, job_name):
    table_names = [
        param
        for param in inspect.signature(JOBS[job_name]).parameters
        if param in TABLES
    ]
    sources = [
        FileStreamSource(spark, folder, table_name)
        for table_name in table_names
        if table_name != "profiles"
    ]
    inputs = {
        table_name: load_table(spark, data_dir, table_name)
        for table_name in table_names
    }
    inputs |= {source.name: source.stream for source in sources}

    class FailingJob(JOBS[job_name]):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError("stopped before the checkpoint")

    for batch_index in range(NUM_BATCHES):
        for source in sources:
            rows = read_rows(data_dir, source.name)
            random.Random(0).shuffle(rows)
            source.deliver(rows[batch_index::NUM_BATCHES])
        if batch_index == 1:
            with pytest.raises(Exception, match="stopped before the checkpoint"):
                FailingJob(**inputs, folder=str(folder / "job")).catch_up()
        else:
            result = JOBS[job_name](**inputs, folder=str(folder / "job")).catch_up()
    return result.toArrow()


def test_replay_runs_multiple_batches_and_quarantines_malformed_lines(
    spark, odd_dir, tmp_path
):
    job = visits.AccessIngest(
        replay_table(spark, odd_dir, "access_lines"), str(tmp_path)
    )
    job.catch_up()
    assert list(job.result.versions.committed()) == [0, 1, 2]
    sql = f"FROM ({read_reference_sql('quarantine_bad_lines')}) WHERE table_name = 'access_lines'"
    assert_matches_sql(job.quarantine.read().toArrow(), sql, odd_dir)


def test_user_becomes_inactive_as_event_time_advances_and_reactivates_on_visit(
    spark, village, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "access_log")
    job = reports.InactiveUsers(
        source.stream, village.profiles, str(tmp_path / "job"), idle_minutes=100
    )
    source.deliver([(1, 2, 1, None, 500), (2, None, 1, None, 400)])
    assert job.catch_up().collect() == []
    source.deliver([(3, None, 1, None, 399)])
    assert to_multiset(job.catch_up()) == to_multiset([(2, "Bo Diaz", 500, 101)])
    source.deliver([(4, 2, 1, None, 450)])
    assert job.catch_up().collect() == []


def test_burst_emits_one_alert_in_batch_that_reaches_threshold(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "access_log")
    job = visits.VisitBursts(source.stream, str(tmp_path / "job"), min_pages=3)
    for pages in ([1, 2, 2], [2, 3], [4]):
        source.deliver([(page, 7, page, None, 25) for page in pages])
        job.catch_up()
    assert to_multiset(job.alerts.read()) == to_multiset([(7, 20, 3, 1)])
    assert to_multiset(job.read()) == to_multiset([(7, 20, 4)])


def test_bursts_aggregate_batch_once_and_scan_new_counts_once(spark, tmp_path):
    job = visits.VisitBursts(
        FileStreamSource(spark, tmp_path, "access_log").stream, str(tmp_path / "job")
    )
    num_keys = 1000
    visits_df = spark.range(-14, num_keys, numPartitions=1).selectExpr(
        "greatest(id, 0) AS by_who", "20L AS slot_from"
    )
    batch_df = materialize(visits_df)
    job.apply(batch_df, 0)
    with shuffle_totals(spark) as metrics:
        job.apply(batch_df, 1)
    # Four scans: the batch twice (for its time partitions and its counts), the previous counts, and the new counts.
    assert 3 * num_keys < metrics["read"] < 4.1 * num_keys
    assert to_multiset(job.read()) == to_multiset([(0, 20, 30)])


@pytest.mark.parametrize("stopped, method", [("result", "merge"), ("alerts", "append")])
def test_alerts_are_exact_with_edge_case_rows_failure_and_compaction(
    spark, tmp_path, stopped, method
):
    source = FileStreamSource(spark, tmp_path, "access_log")

    def create_job():
        job = visits.VisitBursts(source.stream, str(tmp_path / "job"), min_pages=2)
        job.counts._full_every = job.result._full_every = 1
        return job

    def inject_failure(*_):
        raise InterruptedError("stopped between two tables")

    null_rows = [
        (1, None, 1, None, 5),
        (2, None, 2, None, 5),
        (3, 8, None, None, 5),
        (4, 8, 3, None, None),
    ]
    burst_rows = [
        (5, 6, 1, None, 5),
        (6, 6, 2, None, 5),
        (7, 7, 1, None, -1),
        (8, 7, 2, None, -10),
    ]
    source.deliver([*null_rows, *burst_rows, (9, 8, 1, None, 5)] * 2)
    create_job().catch_up(2)
    source.deliver([burst_rows[0], (10, 7, 3, None, -5), (11, 8, 2, None, 9)])
    failing_job = create_job()
    setattr(getattr(failing_job, stopped), method, inject_failure)
    with pytest.raises(Exception, match="stopped between two tables"):
        failing_job.catch_up(2)
    source.deliver(null_rows)
    job = create_job()
    assert to_multiset(job.catch_up(2)) == to_multiset(
        [(6, 0, 2), (7, -10, 3), (8, 0, 2)]
    )
    assert to_multiset(job.alerts.read()) == to_multiset(
        [(6, 0, 2, 0), (7, -10, 2, 0), (8, 0, 2, 1)]
    )


def test_late_visit_merges_two_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "access_log")
    job = visits.VisitSessions(source.stream, str(tmp_path / "job"))
    source.deliver([(1, 7, 1, None, 160), (2, 7, 1, None, 100)])
    assert to_multiset(job.catch_up()) == to_multiset(
        [(7, 160, 160, 1), (7, 100, 100, 1)]
    )
    source.deliver([(3, 7, 1, None, 130), (4, 7, 1, None, 160), (5, 7, 1, None, 69)])
    assert to_multiset(job.catch_up()) == to_multiset(
        [(7, 160, 100, 4), (7, 69, 69, 1)]
    )


def test_state_partitions_default_to_one_per_core(spark, small_dir, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    reports.PopularUsers(
        replay_table(session, small_dir, "friendships", batches=1), str(tmp_path)
    ).catch_up()
    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


def test_state_partition_count_is_configurable(spark, small_dir, tmp_path):
    reports.PopularUsers(
        replay_table(spark, small_dir, "friendships", batches=1), str(tmp_path)
    ).catch_up(3)
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    "job, expected",
    [
        (visits.VisitSessions, {3, 4}),
        (visits.ReturnVisits, {3, 4}),
        (visits.VisitBursts, {4}),
    ],
)
def test_batch_scans_only_its_own_and_nearby_time_partitions(
    spark, tmp_path, monkeypatch, job, expected
):
    source = FileStreamSource(spark, tmp_path, "access_log")
    job = job(source.stream, str(tmp_path / "job"), period=1000)
    source.deliver([(period, 1, 2, None, 1000 * period + 20) for period in range(9)])
    job.catch_up(2)
    scanned_folders = []
    original_scan = TimePartitionedTable._scan
    monkeypatch.setattr(
        TimePartitionedTable,
        "_scan",
        lambda self, folders: scanned_folders.extend(folders)
        or original_scan(self, folders),
    )
    source.deliver([(10, 2, 1, None, 4005)])
    job.start(availableNow=True).awaitTermination()
    assert {int(folder.rpartition("_")[2]) for folder in scanned_folders} == expected


def test_session_can_span_multiple_time_partitions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "access_log")
    job = visits.VisitSessions(source.stream, str(tmp_path / "job"), period=50)
    for times, expected in [
        (range(-90, 211, 30), (210, -90, 11)),
        ([55], (210, -90, 12)),
        ([240], (240, -90, 13)),
    ]:
        source.deliver([(time, 7, 1, None, time) for time in times])
        assert to_multiset(job.catch_up()) == to_multiset([(7, *expected)])


def test_return_visits_are_exact_without_shuffling_unrelated_history(spark, tmp_path):
    rng = random.Random(0)
    source = FileStreamSource(spark, tmp_path, "access_log")
    job = visits.ReturnVisits(source.stream, str(tmp_path / "job"), limit=5)
    mutual_visits = [
        (access_id, *rng.sample(range(3), 2), None, rng.randrange(-90, 90))
        for access_id in range(-150, 150)
    ]
    unrelated_visits = [(i, i, -i, None, i % 90) for i in range(1000, 11_000)]
    job.apply(
        table(spark, "access_log", unrelated_visits + mutual_visits[:100]).drop(
            "access_type"
        ),
        0,
    )
    job.apply(table(spark, "access_log", mutual_visits[80:200]).drop("access_type"), 1)
    with shuffle_totals(spark) as metrics:
        job.apply(
            table(spark, "access_log", mutual_visits[180:]).drop("access_type"), 2
        )
    expected = []
    for access_id, user_id, page, _, time in mutual_visits:
        return_visits = [
            (time - row[4], row[0])
            for row in mutual_visits
            if row[1:3] == (page, user_id) and 1 <= time - row[4] <= 5
        ]
        expected += [
            (access_id, user_id, page, return_id, delay)
            for delay, return_id in sorted(return_visits)[:1]
        ]
    assert to_multiset(job.read()) == to_multiset(expected)
    assert metrics["rows"] < len(unrelated_visits) / 4

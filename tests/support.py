"""Helpers for building small test tables and comparing results with SQL or plain Python references."""

import random
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

import kithlens
from kithlens.graph.network import FriendGraph
from kithlens.model import TABLES
from kithlens.sources.tables import create_local_dataframe
from kithlens.streaming.live import read_parquet_stream

PACKAGE_DIR = Path(kithlens.__file__).parent


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, list(rows), TABLES[name].toNullable().toDDL())


def numbered_lines(
    texts: Iterable[str | None], first_id: int = 1, file_name: str = "new.csv"
) -> list[tuple]:
    return [(line_id, file_name, text) for line_id, text in enumerate(texts, first_id)]


def make_friend_graph(spark: SparkSession, pairs: Iterable[tuple]) -> FriendGraph:
    return FriendGraph.of(
        table(
            spark,
            "friendships",
            [(i, a, b, None, None) for i, (a, b) in enumerate(pairs)],
        )
    )


def make_access_log(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    return table(
        spark, "access_log", [(i, a, b, None, None) for i, (a, b) in enumerate(pairs)]
    )


def random_pairs(seed: int, num_users: int, num_pairs: int) -> list[tuple]:
    """Generate random edges, allowing duplicates and self-loops, plus two edges with a null endpoint."""
    rng = random.Random(seed)
    return [
        (rng.randrange(num_users), rng.randrange(num_users)) for _ in range(num_pairs)
    ] + [(None, 1), (2, None)]


def build_adjacency_sets(pairs: Iterable[tuple]) -> dict[int, set[int]]:
    friends = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            friends[a].add(b)
            friends[b].add(a)
    return dict(friends)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def write_rows(path: Path, name: str, rows: Iterable[tuple]) -> None:
    schema = TABLES[name].toNullable()
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


class FileStreamSource:
    """A streaming source directory for one table, with one Parquet file written per batch of rows."""

    def __init__(self, spark, folder, name):
        self.folder, self.name = folder / name, name
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), TABLES[name])

    def deliver(self, rows):
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", self.name, rows
        )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def read_reference_sql(name: str) -> str:
    (path,) = PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query result, ignoring row order and float rounding."""
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in expected.schema:
        values = expected[field.name].to_pylist()
        if pa.types.is_floating(field.type):
            values = [
                None if value is None else pytest.approx(value, rel=1e-12)
                for value in values
            ]
        assert actual[field.name].to_pylist() == values, field.name


def run_concurrently(jobs: Mapping[object, Callable]) -> dict[object, Future]:
    """Run small jobs in a thread pool. Each is dominated by query planning, which uses only one core."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(job) for key, job in jobs.items()}


def selected_cases(request: pytest.FixtureRequest, test: Callable) -> list[dict]:
    """Return the parameters of each case of a parametrized test selected in this pytest run."""
    return [
        item.callspec.params
        for item in request.session.items
        if getattr(item, "function", None) is test
    ]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_multiple_partitions(spark: SparkSession):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    return configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.finalPhysicalPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


@contextmanager
def shuffle_totals(spark: SparkSession):
    """Yield the enclosed jobs' shuffle write metrics (`rows`, `bytes`) and input rows (`read`), populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage):
            metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage)
            totals.update(
                rows=metrics.shuffleWriteRecords(), bytes=metrics.shuffleWriteBytes()
            )
            totals.update(read=metrics.inputRecords())

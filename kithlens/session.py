"""SparkSession setup and the configuration that the jobs depend on."""

import math
import re
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Each default applies only if the key is not already set on the session.
JOB_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of users and pages, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Per-task targets for `small_tasks`: shuffle rows, and compressed bytes per file split and coalesced partition.
SMALL_TASK_ROWS = 500_000
SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
}


def apply_job_defaults(spark: SparkSession) -> SparkSession:
    """Apply any unset `JOB_DEFAULTS` to a running session. The library's table readers do this automatically."""
    for key, value in JOB_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by spark-submit."""
    builder = (
        SparkSession.builder.appName("kithlens")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Capturing the Python call site of every column expression dominates the runtime of short iterative steps.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_job_defaults(builder.getOrCreate())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, rows: int, rows_per_task: int = 1_000_000
) -> int:
    """Estimate a partition count for data that Spark cannot size, using as many cores as `rows` justifies."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, 20 * rows // rows_per_task
    )
    return max(1, min_partitions, math.ceil(rows / rows_per_task))


def run_in_parallel(
    spark: SparkSession, job: Callable[[str], object], names: Collection[str]
) -> dict[str, Future]:
    """Run `job` for a small set of names, one thread each, and wait for all to finish even if some fail."""
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set the Spark config `key` to `value`, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def small_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily scale the partition count with the size of `table` so that tasks stay small.

    Spark sizes partitions by compressed bytes, up to a fixed partition count. Rows of a few ids take about
    20x that space in a hash table or sort. Settings that already produce smaller tasks are left unchanged.
    """
    spark = table.sparkSession
    num_partitions = math.ceil(table.count() / SMALL_TASK_ROWS)
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    with ExitStack() as stack:
        if num_partitions > int(
            spark.conf.get(initial_partitions_key, None) or shuffle_partitions(spark)
        ):
            stack.enter_context(
                temporary_setting(spark, initial_partitions_key, str(num_partitions))
            )
        for key, max_bytes in SMALL_TASK_BYTES.items():
            if num_partitions > 1 and _parse_byte_size(spark.conf.get(key)) > max_bytes:
                stack.enter_context(temporary_setting(spark, key, str(max_bytes)))
        yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")

"""Shared streaming utilities: file sources and a base class for result tables updated per micro-batch.

Visits can arrive months late and must still be counted, so no job sets a watermark. State is keyed at
the finest granularity the result allows, and never holds a list that grows with one user's traffic.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kithlens.session import apply_job_defaults, shuffle_partitions, temporary_setting
from kithlens.sources.tables import load_table, table_path
from kithlens.storage.folders import resolve_hadoop_path
from kithlens.storage.periods import TimePartitionedTable
from kithlens.storage.scratch import ScratchTable, new_scratch_path
from kithlens.storage.versions import AppendTable, KeyedTable, SnapshotTable

NUM_SALT_BUCKETS = 64


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory. `path` may also be a single file."""
    reader = apply_job_defaults(spark).readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    # The file source accepts a directory or a glob pattern, but not a plain file path.
    return reader.parquet(f"{path}{{}}" if file_system.isFile(hadoop_path) else path)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of roughly `batches` micro-batches to backfill a streaming job.

    The file source reads whole files, so a table with too few is first copied into smaller files.
    """
    df = load_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    if len(df.inputFiles()) < batches:
        path = new_scratch_path(spark, table_name)
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = spark.read.schema(df.schema).parquet(path)
    return read_parquet_stream(
        spark, path, df.schema, math.ceil(len(df.inputFiles()) / batches)
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream without a watermark, emitting each distinct row in the batch where it first arrives.

    A salted first pass mitigates skew by deduplicating hot rows across many tasks before the final pass.
    """
    return (
        df.withColumn("salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )


class LiveTable(ABC):
    """Base class for jobs that update a `result` table after each micro-batch of the `updates` stream.

    The job's tables and checkpoint are stored under `folder`. Each table uses the batch ID as its version
    number, so a job restarted on the same folder applies every batch exactly once.
    """

    result: AppendTable | KeyedTable | TimePartitionedTable | SnapshotTable

    def __init__(self, updates: DataFrame, folder: str):
        self.spark = updates.sparkSession
        self.updates = updates
        self.folder = folder
        # Materializes intermediate results that `apply` reuses; cleared after each batch.
        self.workspace = ScratchTable(self.spark)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of `updates` and commit the changes."""

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.result.read()

    def start(
        self, state_partitions: int | None = None, **trigger_options
    ) -> StreamingQuery:
        """Start the streaming query. Extra keyword arguments are passed to `DataStreamWriter.trigger`.

        `state_partitions` cannot be changed after the first start. It defaults to the session's number of
        shuffle partitions or, in local mode when that setting is not configured, the number of cores.
        """
        writer = self.updates.writeStream.outputMode("update").foreachBatch(
            self._on_batch
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        sc = self.spark.sparkContext
        conf_key = "spark.sql.shuffle.partitions"
        use_core_count = (
            sc.master.partition("[")[0] == "local"
            and self.spark.conf.get(conf_key, None) is None
        )
        default_partitions = (
            sc.defaultParallelism if use_core_count else shuffle_partitions(self.spark)
        )
        with temporary_setting(
            self.spark, conf_key, str(state_partitions or default_partitions)
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        return self.read()

    def follow(self, interval: str, state_partitions: int | None = None) -> DataFrame:
        """Process a batch every `interval` until the stream is stopped, and return the result."""
        self.start(state_partitions, processingTime=interval).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs the stateful operators exactly once and moves it to the main
        # session, where adaptive query execution is enabled.
        staging_table = ScratchTable(self.spark)
        try:
            self.apply(staging_table.store(batch_df), batch_id)
        finally:
            staging_table.discard()
            self.workspace.discard()

"""Message passing along edges for iterative graph algorithms."""

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.operators.aggregates import count_by
from kithlens.operators.joins import left_join_default
from kithlens.session import shuffle_partitions
from kithlens.sources.tables import create_local_dataframe

# Fewer edges than this do not justify the overhead of a separate task.
MIN_LINKS_PER_TASK = 50_000


class LinkIndex:
    """A materialized (source, target, ...) edge table, shuffled once and cached for reuse across iterations.

    Edges stay partitioned and sorted by source, so each iteration shuffles only the per-node values.
    Skewed sources with too many edges for one task are salted, and their values are replicated to each
    salt bucket. Partitions lost with an executor are recomputed from the materialized table.
    Use as a context manager.
    """

    def __init__(self, links: DataFrame, min_links_per_task: int = MIN_LINKS_PER_TASK):
        spark = links.sparkSession
        num_links = links.count()
        links_per_task = max(
            min_links_per_task, math.ceil(num_links / shuffle_partitions(spark))
        )
        num_partitions = max(1, math.ceil(num_links / links_per_task))

        # There are fewer skewed sources than partitions, which bounds this collect and the broadcast.
        skewed_sources = (
            count_by(links, ["source"]).filter(F.col("n") > links_per_task).collect()
            if num_partitions > 1
            else []
        )
        self._keys = ["source", "part"] if skewed_sources else ["source"]
        if skewed_sources:
            salt_counts = [
                (source, math.ceil(2 * degree / links_per_task))
                for source, degree in skewed_sources
            ]
            self._parts = F.broadcast(
                create_local_dataframe(
                    spark, salt_counts, "source bigint, parts bigint"
                )
            )
            links = (
                self._with_parts(links)
                .withColumn("part", F.pmod(F.xxhash64("target"), "parts"))
                .drop("parts")
            )
        partitioned_links = links.repartition(
            num_partitions, *self._keys
        ).sortWithinPartitions(*self._keys)
        self._links = partitioned_links.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def follow(self, values: DataFrame) -> DataFrame:
        """Join `values`, keyed by `id`, to their outgoing edges. The `id` column is returned as `source`."""
        values = values.withColumnRenamed("id", "source")
        if "part" in self._keys:
            salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
            values = self._with_parts(values).withColumn("part", salts).drop("parts")
        return self._links.join(values, self._keys).drop("part")

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return left_join_default(df, self._parts, "source", {"parts": 1})

    def __enter__(self) -> "LinkIndex":
        return self

    def __exit__(self, *_) -> None:
        self._links.unpersist()

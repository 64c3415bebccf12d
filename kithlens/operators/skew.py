"""Salted joins for skewed data, where a few keys account for a large share of the rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.operators.aggregates import count_by
from kithlens.operators.joins import left_join_default
from kithlens.session import shuffle_partitions
from kithlens.sources.tables import create_local_dataframe

# Fewer rows than this do not justify a separate task.
MIN_ROWS_PER_TASK = 50_000


class HotKeys:
    """Detects the ids in a single-column DataFrame that have too many rows for one task."""

    def __init__(self, ids: DataFrame, min_rows_per_task: int = MIN_ROWS_PER_TASK):
        spark = ids.sparkSession
        rows_per_task = max(min_rows_per_task, ids.count() / shuffle_partitions(spark))
        # There are fewer hot keys than shuffle partitions, which bounds this collect and the broadcast.
        hot_keys = (
            count_by(ids, ids.columns).filter(F.col("n") > rows_per_task).collect()
        )
        salt_counts = [
            (key, math.ceil(4 * num_rows / rows_per_task)) for key, num_rows in hot_keys
        ]
        self._salts = (
            create_local_dataframe(spark, salt_counts, "id bigint, salts bigint")
            if hot_keys
            else None
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left join, salting the hot keys in `df` and replicating their `lookup` rows per salt."""
        if self._salts is None:
            return df.join(lookup, key, how)
        salt_counts = F.broadcast(self._salts.toDF(key, "salts"))
        left, right = (
            left_join_default(side, salt_counts, key, {"salts": 1})
            for side in (df, lookup)
        )
        left = left.withColumn("salt", F.pmod(F.xxhash64(*df.columns), "salts"))
        right = right.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        )
        return (
            left.drop("salts")
            .join(right.drop("salts"), [key, "salt"], how)
            .drop("salt")
        )

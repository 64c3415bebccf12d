"""Top-k, row numbers and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlens.sources.tables import create_local_dataframe
from kithlens.storage.scratch import materialize

Order = Sequence[Column | str]


def top_k(rows: DataFrame, by: str, k: int, tiebreak: str) -> DataFrame:
    """Return the `k` rows with the largest `by`, breaking ties by ascending `tiebreak`."""
    return rows.orderBy(F.desc(by), tiebreak).limit(k)


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the first `k` rows of each group by `order`, with their 1-based rank in `place`.

    Spark plans this pattern as a window group limit: each task keeps only its local top `k` rows per
    group before the shuffle, so no task receives an entire skewed group. This applies for `k`
    up to `spark.sql.optimizer.windowGroupLimitThreshold`, which defaults to 1000.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= k)


def order_by_key(rows: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """Sort by `key` in its native order, or bytewise as a string (1, 10, 100, 2) if `as_text` is set."""
    return rows.orderBy(F.col(key).cast("string") if as_text else F.col(key))


def range_partition(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort by `order`, adding the partition id `slice` and a 0-based `slice_row` within it.

    Partition boundaries are sampled, so the result is materialized to keep them consistent across readers.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of this id hold the row index within the partition.
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return materialize(
        ordered.withColumns({"slice": F.spark_partition_id(), "slice_row": row_index})
    )


def with_lag(partitioned: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Add the previous value of the non-null `column` per `key`. Input must be range-partitioned by `key` first.

    This is a skew-safe `lag`: the window stays within a partition, and one row per key and
    partition carries the last value across each partition boundary.
    """
    partition_keys = [key, "slice"]
    last_values = partitioned.groupBy(partition_keys).agg(
        F.max_by(column, "slice_row").alias("last")
    )
    boundary_values = last_values.select(
        *partition_keys,
        F.lag("last").over(Window.partitionBy(key).orderBy("slice")).alias(name),
    )
    local_lag = F.lag(column).over(
        Window.partitionBy(partition_keys).orderBy("slice_row")
    )
    return partitioned.join(boundary_values, partition_keys).withColumn(
        name, F.coalesce(local_lag, name)
    )


def with_row_number(rows: DataFrame, order: Order, name: str) -> DataFrame:
    """Add a global 1-based row number, ordered by `order`."""
    partitioned = _with_partition_offsets(
        range_partition(rows, order), {name: F.count("*")}
    )
    return partitioned.select(
        *rows.columns, (F.col(name) + F.col("slice_row") + 1).alias(name)
    )


def number_within(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number by `order` within each group of non-null `keys`, for groups of any size.

    If `size` is given, each row spans the number of positions in that column and is assigned the last one.
    """
    partitioned = range_partition(rows, [*keys, *order])
    partition_keys = [*keys, "slice"]
    position_count = F.sum(size) if size else F.count("*")
    if size:
        partitioned = partitioned.withColumn(
            "slice_row",
            position_count.over(Window.partitionBy("slice").orderBy("slice_row")),
        )
    partition_stats = partitioned.groupBy(partition_keys).agg(
        position_count.alias("rows"), F.max("slice_row").alias("last")
    )
    offset = F.sum("rows").over(Window.partitionBy(*keys).orderBy("slice")) - F.col(
        "last"
    )
    with_offsets = partitioned.join(
        partition_stats.select(*partition_keys, offset.alias(name)), partition_keys
    )
    return with_offsets.select(
        *rows.columns, (F.col(name) + F.col("slice_row")).alias(name)
    )


def running_totals(
    rows: DataFrame, order: Order, totals: Mapping[str, str]
) -> DataFrame:
    """Add inclusive cumulative sums by `order`. `totals` maps output column names to integer input columns."""
    sums = {name: F.sum(column) for name, column in totals.items()}
    partitioned = _with_partition_offsets(range_partition(rows, order), sums)
    running_window = (
        Window.partitionBy("slice")
        .orderBy("slice_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *rows.columns,
        *[(F.col(name) + sums[name].over(running_window)).alias(name) for name in sums],
    )


def _with_partition_offsets(
    partitioned: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add each aggregate's total over all preceding partitions. Collects one row per partition to the driver."""
    cumulative = [0] * len(aggregates)
    offsets = []
    for partition_id, *values in sorted(
        partitioned.groupBy("slice").agg(*aggregates.values()).collect()
    ):
        offsets.append((partition_id, *cumulative))
        cumulative = [
            total + (value or 0)
            for total, value in zip(cumulative, values, strict=True)
        ]
    schema = ", ".join(["slice int", *[f"{name} bigint" for name in aggregates]])
    return partitioned.join(
        F.broadcast(create_local_dataframe(partitioned.sparkSession, offsets, schema)),
        "slice",
    )

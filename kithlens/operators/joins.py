"""Equi-joins on keys with the same column names on both sides. Null join keys never match."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kithlens.operators.id_sets import exclude_ids
from kithlens.storage.scratch import ScratchTable

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Approximate number of ids that fit within Spark's auto-broadcast threshold.
FEW_ARRIVALS = 500_000

# Approximate per-row overhead in a broadcast hash table.
_ROW_OVERHEAD_BYTES = 64


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Measure `rows` and hint a broadcast join if they fit in `max_bytes`, or a sort-merge join otherwise."""
    row_text = F.concat_ws("", *[F.col(name).cast("string") for name in rows.columns])
    estimated_bytes = (
        rows.agg(F.sum(F.octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return F.broadcast(rows) if estimated_bytes <= max_bytes else rows.hint("merge")


def left_join_default(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Perform a left outer join and fill nulls with the per-column values in `defaults`."""
    return multi_left_join(left, [right], on, defaults)


def multi_left_join(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    on: str | list[str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Apply `left_join_default` to several tables. They share a join key, so `left` is shuffled once."""
    joined = reduce(lambda acc, right: acc.join(right, on, "left"), right_dfs, left)
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def broadcast_lookup(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    defaults: Mapping[str, object],
    max_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Apply `left_join_default`, broadcasting `right` if it fits in `max_bytes` to avoid shuffling `left`."""
    return left_join_default(left, broadcast_if_small(right, max_bytes), on, defaults)


def semi_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Return the rows of `left` whose key is in `right`. Keys in `right` are deduplicated before the shuffle."""
    return left.join(right.select(on).distinct(), on, "left_semi").select(left.columns)


def anti_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Return the rows of `left` whose key is not in `right`. Keys in `right` are deduplicated before the shuffle."""
    return left.join(right.select(on).distinct(), on, "left_anti").select(left.columns)


def filter_new_records(
    incoming: DataFrame, stored: DataFrame, on: str | list[str]
) -> DataFrame:
    """Anti join `incoming`, which must have unique join keys, against a potentially much larger `stored` table.

    A plain anti join would shuffle `stored`. Looking up the incoming keys only scans it, provided `incoming`
    is small enough to broadcast. For larger batches, stored integer ids are shuffled as bitmaps.
    """
    scratch = ScratchTable(incoming.sparkSession)
    incoming = scratch.store(incoming, rows=F.count("*"))
    has_integer_key = isinstance(on, str) and all(
        isinstance(df.schema[on].dataType, IntegralType) for df in (incoming, stored)
    )
    if has_integer_key and scratch.metrics["rows"] > FEW_ARRIVALS:
        return exclude_ids(incoming, stored, on)
    return anti_join(incoming, stored.join(incoming, on, "left_semi"), on)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union `parts` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)

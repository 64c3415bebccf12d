"""Sets of integer ids, represented as one bitmap row per bucket of 64 consecutive ids.

The bitmaps are exact for any ids. Dense ids share a shuffle row, while sparse ids take one row each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.storage.scratch import materialize

# Maximum number of bitmap rows in the broadcast duplicate filter. A prime spreads out ids with a fixed stride.
FILTER_RUNS = 524_287


def exclude_ids(rows: DataFrame, excluded_ids: DataFrame, key: str) -> DataFrame:
    """Return the `rows` whose `key` is not in `excluded_ids`. Null ids never match."""
    bitmaps = excluded_ids.groupBy(_run(key).alias("_run")).agg(
        F.bit_or(_bit_mask(key)).alias("_bits")
    )
    return (
        rows.join(bitmaps, _run(key) == F.col("_run"), "left")
        .filter(~_is_bit_set(key))
        .select(rows.columns)
    )


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with a guaranteed unique `key` and duplicate candidates, shuffling only ids.

    The candidates include every row with a duplicate or null id, plus a few false positives from shared bits.
    """
    seen_bits = F.bit_or(_bit_mask(key))
    even_count_bits = seen_bits.bitwiseXOR(F.bit_xor(_bit_mask(key)))
    # The counts match only if no id in the bucket occurs more than twice. Otherwise, any of its ids may be a duplicate.
    candidate_bits = F.when(
        F.count("*") == F.bit_count(seen_bits) + F.bit_count(even_count_bits),
        even_count_bits,
    ).otherwise(seen_bits)
    bitmaps = (
        rows.groupBy(_run(key).alias("_run"))
        .agg(candidate_bits.alias("_bits"))
        .filter(F.col("_bits") != 0)
    )
    bitmap_filter = bitmaps.groupBy(
        F.pmod("_run", F.lit(FILTER_RUNS)).alias("_run")
    ).agg(F.bit_or("_bits").alias("_bits"))
    joined = rows.join(
        F.broadcast(materialize(bitmap_filter)),
        F.pmod(_run(key), F.lit(FILTER_RUNS)) == F.col("_run"),
        "left",
    )
    is_candidate = F.col(key).isNull() | _is_bit_set(key)
    return joined.filter(~is_candidate).select(rows.columns), materialize(
        joined.filter(is_candidate).select(rows.columns)
    )


def _run(key: str) -> Column:
    return F.shiftright(F.col(key).cast("bigint"), 6)


def _bit_mask(key: str) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col(key).bitwiseAND(63).cast("int")
    )


def _is_bit_set(key: str) -> Column:
    return F.coalesce(F.col("_bits").bitwiseAND(_bit_mask(key)) != 0, F.lit(False))

"""Aggregations. Spark partially aggregates before the shuffle, so a hot key shuffles only one row per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.operators.states import aggregate_states


def count_by(
    df: DataFrame, keys: Sequence[str], name: str = "n", states: Sequence[str] = ()
) -> DataFrame:
    """Count rows per key, separately for each of `states` if given. Null keys form their own group."""
    if states:
        return aggregate_states(
            df, keys, lambda state: [F.count(state).alias(name)], states
        )
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, name: str = "n"
) -> DataFrame:
    """Return the exact count of distinct non-null values of `column` per key."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))


def min_per_key(
    df: DataFrame, keys: Sequence[str], column: str, name: str = "min_value"
) -> DataFrame:
    """Return the minimum of `column` per key, or null if all of the key's values are null."""
    return df.groupBy(*keys).agg(F.min(column).alias(name))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each key's row with the smallest `order_by` value, which must be unique and non-null."""
    first_row = F.min_by(F.struct(*df.columns), order_by).alias("first")
    return df.groupBy(*keys).agg(first_row).select("first.*")


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, preserving column names. All-null groups sum to 0."""
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*sums)


def global_mean(df: DataFrame, column: str) -> DataFrame:
    """Return one row (total, n, mean, mean_truncated) for an integer column. The means are null if `n` is 0."""
    totals = df.agg(
        F.coalesce(F.sum(column), F.lit(0)).alias("total"), F.count(column).alias("n")
    )
    return totals.withColumns(
        {
            "mean": F.try_divide("total", "n"),
            "mean_truncated": F.expr("total div nullif(n, 0)"),
        }
    )

"""Projections and filters."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order, preserving duplicate rows."""
    return df.select(*columns)


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.filter(reduce(and_, [F.col(name).isNotNull() for name in columns]))


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where `column` equals `value`. Matching is case- and whitespace-sensitive; null never matches."""
    return df.filter(F.col(column) == F.lit(value))


def having_above(
    df: DataFrame, keys: Sequence[str], aggregate: Column, threshold: float
) -> DataFrame:
    """Return the keys and aliased `aggregate` of groups whose aggregate is strictly above `threshold`."""
    aggregated = df.groupBy(*keys).agg(aggregate)
    return aggregated.filter(aggregated[len(keys)] > threshold)


def above_mean(df: DataFrame, column: str) -> Column:
    """Return a predicate testing whether `column` is strictly above its mean in `df`, using a scalar subquery."""
    return F.col(column) > df.agg(F.avg(column)).scalar()


def filter_above_mean(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is strictly above its mean in `df`."""
    return df.filter(above_mean(df, column))

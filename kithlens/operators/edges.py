"""Operators on edge lists, such as friendships and visits, where each row links two ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.operators.aggregates import count_by


def flag_self_references(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Add `is_self`: whether the two ids are equal, or null if either is null."""
    return edges.withColumn("is_self", F.col(src) == F.col(dst))


def edge_endpoints(
    edges: DataFrame, src: str, dst: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row (id) per non-null edge endpoint, with the edge's `extra_columns`."""
    return edges.select(
        F.explode(F.array(src, dst)).alias("id"), *extra_columns
    ).dropna(subset="id")


def degree(
    edges: DataFrame, src: str, dst: str, name: str = "n", states: Sequence[str] = ()
) -> DataFrame:
    """Return the degree of each vertex. Duplicate edges count separately and self-loops count twice."""
    return count_by(edge_endpoints(edges, src, dst, states), ["id"], name, states)


def mirror_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return every edge in both directions as (user_id, friend_id), using a single scan."""
    forward = F.struct(F.col(src).alias("user_id"), F.col(dst).alias("friend_id"))
    backward = F.struct(F.col(dst).alias("user_id"), F.col(src).alias("friend_id"))
    return edges.select(F.inline(F.array(forward, backward)))


def distinct_pairs(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return the distinct ordered (`src`, `dst`) pairs."""
    return edges.select(src, dst).distinct()


def with_ordered_endpoints(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Add `low_id` and `high_id`, dropping self-loops and edges with a null endpoint."""
    return edges.filter(F.col(src) != F.col(dst)).withColumns(
        {"low_id": F.least(src, dst), "high_id": F.greatest(src, dst)}
    )


def dedupe_undirected(edges: DataFrame, src: str, dst: str, order_by: str) -> DataFrame:
    """Keep each unordered pair's first row by the unique column `order_by`, with the pair's row count in `copies`.

    Self-loops and edges with a null endpoint are dropped.
    """
    first_row = F.min_by(F.struct(*edges.columns), order_by).alias("first")
    pairs = with_ordered_endpoints(edges, src, dst).groupBy("low_id", "high_id")
    return pairs.agg(first_row, F.count("*").alias("copies")).select(
        "first.*", "copies"
    )


def except_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of `left` not in `right`, matching columns by position with null-safe equality.

    A single aggregation over both sides replaces an anti join and a distinct, and partial
    aggregation deduplicates hot pairs before the shuffle.
    """
    left_tagged = left.withColumn("excluded", F.lit(False))
    right_tagged = right.toDF(*left.columns).withColumn("excluded", F.lit(True))
    pairs = (
        left_tagged.union(right_tagged)
        .groupBy(*left.columns)
        .agg(F.bool_or("excluded").alias("excluded"))
    )
    return pairs.filter(~F.col("excluded")).drop("excluded")

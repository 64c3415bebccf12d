"""Entry points that run the approximate queries on a directory of Parquet tables with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.graph.network import FriendGraph
from kithlens.model import BASE_TABLES
from kithlens.sketches import estimates
from kithlens.sources.tables import load_table, load_tables
from kithlens.storage.scratch import new_scratch_path


def approx_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visit count and approximate distinct page count."""
    return estimates.approx_distinct_pages(
        *load_tables(spark, data_dir, "profiles", "access_log")
    )


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per nationality by day, week, month and quarter from stored daily sketches."""
    tables = load_tables(spark, data_dir, "profiles", "access_log")
    return estimates.approx_reach_rollup(
        *tables, new_scratch_path(spark, "daily_reach")
    )


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which pages receive at least 0.2% of all visits."""
    return estimates.approx_heavy_pages(load_table(spark, data_dir, "access_log"))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of friend count, visits and idle time per nationality."""
    return estimates.approx_activity_quantiles(
        *load_tables(spark, data_dir, *BASE_TABLES)
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap for the ten most visited pages."""
    return estimates.approx_audience_overlap(load_table(spark, data_dir, "access_log"))


def approx_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users within two and three hops of each user in the friendship graph."""
    return estimates.approx_hop_reach(FriendGraph.load(spark, data_dir))

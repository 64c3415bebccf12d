"""Entry points that run the graph jobs on a directory of Parquet tables with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.graph import (
    communities,
    components,
    cores,
    influence,
    neighbours,
    paths,
    spread,
    triangles,
)
from kithlens.graph.network import FriendGraph
from kithlens.sources.tables import load_table


def popular_among_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's degree with the mean degree of their friends."""
    return neighbours.popular_among_friends(FriendGraph.load(spark, data_dir))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten non-friends by mutual friend count."""
    return neighbours.friend_suggestions(FriendGraph.load(spark, data_dir))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with similar friend sets, such as duplicate accounts."""
    return neighbours.similar_users(FriendGraph.load(spark, data_dir))


def mutual_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mutual friends of each pair of friends."""
    return triangles.mutual_friends(FriendGraph.load(spark, data_dir))


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's local clustering coefficient."""
    return triangles.clustering_coefficients(FriendGraph.load(spark, data_dir))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return components.friend_components(
        FriendGraph.load(spark, data_dir), load_table(spark, data_dir, "profiles")
    )


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts with similar friend sets and identify each group's main account."""
    return components.duplicate_accounts(
        FriendGraph.load(spark, data_dir), load_table(spark, data_dir, "profiles")
    )


def visit_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the visit graph."""
    return components.visit_strong_components(load_table(spark, data_dir, "access_log"))


def page_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank, which gives more weight to visits from frequently visited users."""
    return influence.page_influence(load_table(spark, data_dir, "access_log"))


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's distance from the highest-degree user and their predecessor on a shortest path."""
    return paths.degrees_of_separation(FriendGraph.load(spark, data_dir))


def friendship_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by the number of two-hop shortest paths that pass through them."""
    return paths.friendship_brokers(FriendGraph.load(spark, data_dir))


def friend_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's k-core number."""
    return cores.friend_core_numbers(FriendGraph.load(spark, data_dir))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the friendship graph."""
    return communities.friend_communities(FriendGraph.load(spark, data_dir))


def friend_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pages that each user's friends most recently liked or left a note on."""
    return spread.friend_activity_feed(
        FriendGraph.load(spark, data_dir), load_table(spark, data_dir, "access_log")
    )


def like_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how each page's likes propagate through the friendship graph."""
    return spread.like_cascades(
        FriendGraph.load(spark, data_dir), load_table(spark, data_dir, "access_log")
    )

"""Entry points that run the ML jobs with default parameters on a directory of Parquet tables.

Models and evaluation metrics are written to a new directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from kithlens.graph.network import FriendGraph
from kithlens.learning import (
    behaviour,
    embeddings,
    forecast,
    inactivity,
    nationality,
    recommendations,
    ties,
)
from kithlens.sources.tables import load_table, load_tables, save_table
from kithlens.storage.scratch import new_scratch_path


def predict_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each visitor's risk of 90-day inactivity, evaluated on the latest 90 days."""
    tables = load_tables(spark, data_dir, "friendships", "access_log")
    return inactivity.predict_inactivity(*tables, new_scratch_path(spark, "inactivity"))


def recommend_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unvisited pages for each user."""
    graph = FriendGraph.load(spark, data_dir)
    access_log = load_table(spark, data_dir, "access_log")
    return recommendations.recommend_pages(
        graph, access_log, new_scratch_path(spark, "recommendations")
    )


def predict_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's ten most likely new friends, evaluated on the last year's friendships."""
    tables = load_tables(spark, data_dir, "profiles", "friendships")
    return ties.predict_friendships(*tables, new_scratch_path(spark, "new_friends"))


def classify_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each friendship using the two profiles and their mutual friends."""
    tables = load_tables(spark, data_dir, "profiles", "friendships")
    return ties.classify_friendships(
        *tables, new_scratch_path(spark, "friendship_kinds")
    )


def infer_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's nationality from friends and hobbies."""
    profiles = load_table(spark, data_dir, "profiles")
    graph = FriendGraph.load(spark, data_dir)
    return nationality.infer_nationality(
        profiles, graph, new_scratch_path(spark, "nationality")
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their activity on the pages they visit."""
    return behaviour.segment_users(
        load_table(spark, data_dir, "access_log"), new_scratch_path(spark, "segments")
    )


def score_unusual_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for crawler or spam behaviour."""
    graph = FriendGraph.load(spark, data_dir)
    access_log = load_table(spark, data_dir, "access_log")
    return behaviour.score_unusual_visitors(
        graph, access_log, new_scratch_path(spark, "unusual_visitors")
    )


def forecast_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily visits per access type."""
    return forecast.forecast_daily_visits(
        load_table(spark, data_dir, "access_log"), new_scratch_path(spark, "forecast")
    )


def embed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of 32-dimensional user embeddings in which friends have similar vectors."""
    return save_table(
        embeddings.embed_users(FriendGraph.load(spark, data_dir)),
        new_scratch_path(spark, "embeddings"),
    )

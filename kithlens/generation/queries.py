"""Synthetic tables that match the row counts of a data directory without using any of its values."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.generation import jobs
from kithlens.sources.tables import load_tables
from kithlens.storage.scratch import new_scratch_path


def generate_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate random friendships, matching the user and friendship counts in `data_dir`."""
    num_users, num_edges = (
        df.count() for df in load_tables(spark, data_dir, "profiles", "friendships")
    )
    return jobs.write_friendships(
        spark, new_scratch_path(spark, "friendships"), num_users, num_edges
    )


def generate_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random access log, matching the user and visit counts in `data_dir`."""
    num_users, num_accesses = (
        df.count() for df in load_tables(spark, data_dir, "profiles", "access_log")
    )
    return jobs.write_access_log(
        spark, new_scratch_path(spark, "access_log"), num_users, num_accesses
    )

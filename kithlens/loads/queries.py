"""The loads on a data folder of Parquet tables, each into a new store under `spark.checkpoint.dir`."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.loads import friendships, intake, profiles, releases, visits
from kithlens.model import LINE_TABLES
from kithlens.plans.extracts import Network
from kithlens.sources.tables import load_table, load_tables
from kithlens.storage.scratch import new_scratch_path


def read_access_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid visit lines as typed rows."""
    return intake.read_access_files(
        load_table(spark, data_dir, "access_lines"), new_scratch_path(spark, "intake")
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected line with its rejection reason."""
    return intake.quarantine_bad_lines(
        *load_tables(spark, data_dir, *LINE_TABLES), new_scratch_path(spark, "intake")
    )


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles after upserting the incoming lines."""
    tables = load_tables(spark, data_dir, "profiles", "profile_lines")
    return profiles.upsert_profiles(*tables, new_scratch_path(spark, "store"))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every profile."""
    tables = load_tables(spark, data_dir, "profiles", "profile_lines")
    return profiles.load_profile_history(*tables, new_scratch_path(spark, "store"))


def merge_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendships after inserting new pairs from the incoming lines."""
    tables = load_tables(spark, data_dir, "friendships", "friendship_lines")
    return friendships.merge_friendships(*tables, new_scratch_path(spark, "store"))


def append_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated stored and incoming visits, each with its 30-day period."""
    tables = load_tables(spark, data_dir, "access_log", "access_lines")
    return visits.append_access_log(*tables, new_scratch_path(spark, "store"))


def refresh_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visit and distinct page counts, updated from the incoming lines."""
    tables = load_tables(spark, data_dir, "profiles", "access_log", "access_lines")
    return visits.refresh_access_summary(*tables, new_scratch_path(spark, "store"))


def load_and_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three feeds and return the report lines that changed."""
    feeds = load_tables(spark, data_dir, *LINE_TABLES)
    return releases.load_and_report_changes(
        Network.load(spark, data_dir), *feeds, new_scratch_path(spark, "store")
    )

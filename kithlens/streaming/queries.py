"""Backfills for the streaming jobs. Each replays its tables from a data directory and returns the final result."""

from pyspark.sql import DataFrame, SparkSession

from kithlens.sources.tables import load_table
from kithlens.storage.scratch import new_scratch_path
from kithlens.streaming import reports, visits
from kithlens.streaming.live import replay_table


def stream_access_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw access lines into a typed, deduplicated table."""
    lines = replay_table(spark, data_dir, "access_lines")
    return visits.AccessIngest(lines, new_scratch_path(spark, "stream")).catch_up()


def stream_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten most visited pages as visits arrive."""
    access_log = replay_table(spark, data_dir, "access_log")
    profiles = load_table(spark, data_dir, "profiles")
    return reports.TopPages(
        access_log, profiles, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total visits and distinct pages per visitor as visits arrive."""
    access_log = replay_table(spark, data_dir, "access_log")
    return reports.AccessSummary(
        access_log, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users inactive for more than 90 days, relative to the latest event time in the log."""
    access_log = replay_table(spark, data_dir, "access_log")
    profiles = load_table(spark, data_dir, "profiles")
    return reports.InactiveUsers(
        access_log, profiles, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_popular_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count friends per user and flag users above the mean as friendships arrive."""
    friendships = replay_table(spark, data_dir, "friendships")
    return reports.PopularUsers(
        friendships, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_unvisited_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the friends each user has never visited as friendships and visits arrive."""
    friendships = replay_table(spark, data_dir, "friendships")
    access_log = replay_table(spark, data_dir, "access_log")
    return reports.UnvisitedFriends(
        friendships, access_log, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_nationality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per nationality as profile updates arrive."""
    lines = replay_table(spark, data_dir, "profile_lines")
    profiles = load_table(spark, data_dir, "profiles")
    return reports.NationalityCounts(
        lines, profiles, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and reports per visitor nationality in sliding 24-hour windows."""
    access_log = replay_table(spark, data_dir, "access_log")
    profiles = load_table(spark, data_dir, "profiles")
    return visits.TrafficWindows(
        access_log, profiles, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visits, extending and merging sessions as late data arrives."""
    access_log = replay_table(spark, data_dir, "access_log")
    return visits.VisitSessions(
        access_log, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_visit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that visit many distinct pages within a ten-minute tumbling window."""
    access_log = replay_table(spark, data_dir, "access_log")
    return visits.VisitBursts(access_log, new_scratch_path(spark, "stream")).catch_up()


def stream_return_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits that the page owner reciprocates within an hour."""
    access_log = replay_table(spark, data_dir, "access_log")
    return visits.ReturnVisits(access_log, new_scratch_path(spark, "stream")).catch_up()

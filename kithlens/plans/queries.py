"""Batch jobs that run on a directory of Parquet tables with their default parameters.

Any side outputs are written to a new directory under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.graph.network import FriendGraph
from kithlens.model import BASE_TABLES
from kithlens.operators.joins import union_all
from kithlens.plans import (
    activity,
    extracts,
    friendships,
    pages,
    people,
    privacy,
    quality,
    reports,
)
from kithlens.sources.delimited import read_table_csv
from kithlens.sources.tables import load_table, load_tables, save_table
from kithlens.storage.scratch import new_scratch_path


def profiles_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and hobby of every American user."""
    return reports.profiles_by_nationality(load_table(spark, data_dir, "profiles"))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owners of the ten most visited pages."""
    return reports.top_pages(*load_tables(spark, data_dir, "profiles", "access_log"))


def nationality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by nationality."""
    return reports.nationality_counts(load_table(spark, data_dir, "profiles"))


def friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count friends per user, including users with none."""
    return reports.friend_counts(
        *load_tables(spark, data_dir, "profiles", "friendships")
    )


def access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total visits and distinct pages visited per user."""
    return reports.access_summary(
        *load_tables(spark, data_dir, "profiles", "access_log")
    )


def unvisited_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (user, friend) pairs where the user never visited the friend's page."""
    return reports.unvisited_friends(
        *load_tables(spark, data_dir, "friendships", "access_log")
    )


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose latest visit is more than 90 days old."""
    return reports.inactive_users(
        *load_tables(spark, data_dir, "profiles", "access_log")
    )


def popular_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose friend count is above the mean."""
    return reports.popular_users(load_table(spark, data_dir, "friendships"))


def mean_friend_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's mean friend count, both exact and truncated."""
    return reports.mean_friend_count(load_table(spark, data_dir, "friendships"))


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a table of per-user friend, visit, inactivity and popularity metrics."""
    overview = people.user_overview(*load_tables(spark, data_dir, *BASE_TABLES))
    return save_table(overview, new_scratch_path(spark, "user_overview"))


def outdated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with no visit in 90 days, flagging whether their page still receives visitors."""
    return people.outdated_pages(
        *load_tables(spark, data_dir, "profiles", "access_log")
    )


def join_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three per-user counts as TSV, then read them back and join them to the profiles."""
    output_dir = new_scratch_path(spark, "saved_counts")
    people.save_counts(
        *load_tables(spark, data_dir, "friendships", "access_log"), output_dir
    )
    return people.join_saved_counts(load_table(spark, data_dir, "profiles"), output_dir)


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user directory sorted lexicographically by id, and return each user's position in three orderings."""
    profiles = load_table(spark, data_dir, "profiles")
    output_dir = new_scratch_path(spark, "directory")
    people.write_directory(profiles, f"{output_dir}/report", f"{output_dir}/rejected")
    return people.directory_positions(profiles)


def hobby_type_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each user's hobby type in the hobby list."""
    return people.hobby_type_lookup(
        *load_tables(spark, data_dir, "profiles", "hobby_list")
    )


def top_hobbies_per_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common hobbies per nationality."""
    return people.top_hobbies_per_nationality(load_table(spark, data_dir, "profiles"))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize visits per visitor, returning each session's length, pages and entry page."""
    return activity.visit_sessions(load_table(spark, data_dir, "access_log"))


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user reactivations after more than 90 inactive days, with their page's visitors during the gap."""
    return activity.returning_users(load_table(spark, data_dir, "access_log"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly, monthly and 90-day active users for each day of the log."""
    return activity.rolling_active_users(load_table(spark, data_dir, "access_log"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each cohort who are retained in later periods."""
    return activity.retention_cohorts(load_table(spark, data_dir, "access_log"))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and visitors by nationality, type and 90-day period, with all subtotals."""
    return activity.activity_cube(
        *load_tables(spark, data_dir, "profiles", "access_log")
    )


def page_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by visit count and compute their audience metrics."""
    return pages.page_audience(load_table(spark, data_dir, "access_log"))


def top_pages_per_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited pages per visitor nationality."""
    return pages.top_pages_per_nationality(
        *load_tables(spark, data_dir, "profiles", "access_log")
    )


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's conversion funnel from view to reaction to friend addition."""
    return pages.engagement_funnel(load_table(spark, data_dir, "access_log"))


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a page's visits exceeded its total for the preceding week."""
    return pages.trending_pages(load_table(spark, data_dir, "access_log"))


def co_visited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, return the ten other pages with the largest visitor overlap."""
    return pages.co_visited_pages(load_table(spark, data_dir, "access_log"))


def next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, return the five other pages most often visited next."""
    return pages.next_pages(load_table(spark, data_dir, "access_log"))


def dedupe_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate friendships by unordered pair, dropping self-loops and counting each pair's original rows."""
    return friendships.distinct_friendships(load_table(spark, data_dir, "friendships"))


def friendship_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the YYMMDD friendship dates and encode them back to YYMMDD."""
    return friendships.friendship_dates(load_table(spark, data_dir, "friendships"))


def friendship_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's monthly growth."""
    return friendships.friendship_growth(load_table(spark, data_dir, "friendships"))


def nationality_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare friendship counts within and between nationalities to those expected by chance."""
    return friendships.nationality_ties(
        *load_tables(spark, data_dir, "profiles", "friendships")
    )


def friendship_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify friendships by whether both, one or neither of the friends still visits the other."""
    return friendships.friendship_upkeep(
        *load_tables(spark, data_dir, "friendships", "access_log")
    )


def unconfirmed_friend_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged friend additions with no matching friendship record."""
    return friendships.unconfirmed_friend_adds(
        *load_tables(spark, data_dir, "friendships", "access_log")
    )


def page_traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each page's visits by the visitor's distance from the owner in the friend graph."""
    graph = FriendGraph.load(spark, data_dir)
    access_log = load_table(spark, data_dir, "access_log")
    return friendships.page_traffic_sources(graph, access_log)


def flag_self_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all friendships and visits with self-references flagged."""
    return quality.self_references(
        *load_tables(spark, data_dir, "friendships", "access_log")
    )


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each schema constraint in each base table."""
    return quality.table_audit(
        *load_tables(spark, data_dir, *BASE_TABLES, "nationality_list", "hobby_list")
    )


def clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the spelling of profile nationalities and hobbies against the lookup tables."""
    return quality.clean_profiles(
        *load_tables(spark, data_dir, "profiles", "nationality_list", "hobby_list")
    )


def export_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the base tables as CSV and return one row per exported line."""
    output_dir = new_scratch_path(spark, "export")
    extracts.export_tables_csv(extracts.Network.load(spark, data_dir), output_dir)
    return union_all(
        spark.read.text(f"{output_dir}/{name}")
        .select(F.lit(name), "value")
        .toDF("table_name", "raw_line")
        for name in BASE_TABLES
    )


def sample_test_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a consistent 10% sample of the network as CSV and return the exported row ids."""
    output_dir = new_scratch_path(spark, "sample")
    extracts.export_sample(extracts.Network.load(spark, data_dir), output_dir)
    return union_all(
        read_table_csv(spark, f"{output_dir}/{name}", name, schema.names[:1])
        .select(F.lit(name), "*")
        .toDF("table_name", "row_id")
        for name, schema in BASE_TABLES.items()
    )


def purge_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge inactive accounts and return friend and visit counts for the remaining users."""
    remaining = extracts.purge_inactive_users(
        extracts.Network.load(spark, data_dir), new_scratch_path(spark, "purged")
    )
    return extracts.activity_counts(remaining)


def export_user_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's data as size-limited JSON documents and read them back."""
    return privacy.export_user_archives(
        extracts.Network.load(spark, data_dir), new_scratch_path(spark, "archives")
    )


def pseudonymize_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pseudonymized profiles and activity counts for a test release. Production needs its own secret."""
    network = extracts.Network.load(spark, data_dir)
    output_dir = new_scratch_path(spark, "release")
    released = privacy.pseudonymize_network(network, output_dir, secret="release-1")
    return released.profiles.join(
        privacy.count_released_activity(released), "id"
    ).withColumnRenamed("id", "pseudonym")

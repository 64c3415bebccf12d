"""Intermediate results and variants of the standard reports, exposed as standalone queries.

Each function applies one operator to the tables in a data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.model import IDLE_MINUTES
from kithlens.operators.aggregates import (
    count_by,
    count_distinct_by,
    global_mean,
    min_per_key,
)
from kithlens.operators.edges import distinct_pairs, except_pairs, mirror_edges
from kithlens.operators.filters import (
    filter_above_mean,
    filter_equals,
    having_above,
    project,
)
from kithlens.operators.joins import multi_left_join, semi_join
from kithlens.operators.ordering import top_k
from kithlens.plans import reports
from kithlens.plans.friendships import encode_yymmdd, friendship_dates
from kithlens.sources.delimited import write_result_tsv, write_table_csv
from kithlens.sources.tables import load_table, load_tables
from kithlens.storage.scratch import new_scratch_path


def profile_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's id and name."""
    return project(load_table(spark, data_dir, "profiles"), ["id", "name"])


def american_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all profile columns for American users."""
    return filter_equals(
        load_table(spark, data_dir, "profiles"), "nationality", "American"
    )


def visits_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per visitor, treating null visitor ids as one group."""
    return count_by(load_table(spark, data_dir, "access_log"), ["by_who"])


def pages_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct pages per visitor."""
    return count_distinct_by(
        load_table(spark, data_dir, "access_log"), ["by_who"], "what_page"
    )


def latest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes since each visitor's latest visit."""
    return min_per_key(
        load_table(spark, data_dir, "access_log"), ["by_who"], "access_time"
    )


def idle_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors last seen more than 90 days ago, including those without a profile."""
    last_access = F.min("access_time").alias("last_access")
    return having_above(
        load_table(spark, data_dir, "access_log"), ["by_who"], last_access, IDLE_MINUTES
    )


def mean_page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean visit count per visited page, both exact and truncated."""
    return global_mean(
        reports.visits_per_page(load_table(spark, data_dir, "access_log")), "visits"
    )


def busy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages whose visit count is above the mean."""
    return filter_above_mean(
        reports.visits_per_page(load_table(spark, data_dir, "access_log")), "visits"
    )


def top_page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited pages and their visit counts, including pages without a profile."""
    return top_k(
        reports.visits_per_page(load_table(spark, data_dir, "access_log")),
        "visits",
        10,
        "what_page",
    )


def visited_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (visitor, page) pairs in the log."""
    return distinct_pairs(
        load_table(spark, data_dir, "access_log"), "by_who", "what_page"
    )


def friendship_rows_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend count for each id in the friendships table, including ids without a profile."""
    return reports.friends_per_person(load_table(spark, data_dir, "friendships")).toDF(
        "id", "n"
    )


def directed_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every friendship row in both directions."""
    return mirror_edges(
        load_table(spark, data_dir, "friendships"), "person_a", "person_b"
    )


def visited_non_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (visitor, page) pairs where the visitor is not a friend of the page owner."""
    visits = (
        load_table(spark, data_dir, "access_log").select("by_who", "what_page").dropna()
    )
    return except_pairs(visits, directed_friendships(spark, data_dir))


def friend_counts_by_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the friend count report using a sort-merge join."""
    return reports.friend_counts(
        *load_tables(spark, data_dir, "profiles", "friendships"), strategy="shuffle"
    )


def friend_counts_by_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the friend count report, using a broadcast join if the counts are small enough."""
    return reports.friend_counts(
        *load_tables(spark, data_dir, "profiles", "friendships"), strategy="broadcast"
    )


def visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits made and received per user, defaulting to zero."""
    made = visits_per_visitor(spark, data_dir).toDF("id", "made")
    received = reports.visits_per_page(load_table(spark, data_dir, "access_log")).toDF(
        "id", "received"
    )
    return multi_left_join(
        profile_names(spark, data_dir),
        [made, received],
        "id",
        {"made": 0, "received": 0},
    )


def recently_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with a visit in the last 90 days."""
    recent_visits = load_table(spark, data_dir, "access_log").filter(
        F.col("access_time") <= IDLE_MINUTES
    )
    return semi_join(
        profile_names(spark, data_dir),
        recent_visits.withColumnRenamed("by_who", "id"),
        "id",
    )


def users_without_recent_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactive users, including those with no visits."""
    return reports.inactive_users(
        *load_tables(spark, data_dir, "profiles", "access_log"),
        include_never_active=True,
    )


def access_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access report's output columns, `name` and `report`."""
    return reports.access_summary(
        *load_tables(spark, data_dir, "profiles", "access_log")
    ).select("name", "report")


def friendships_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count friendship rows by start date, with the date also encoded as YYMMDD."""
    dated_friendships = friendship_dates(load_table(spark, data_dir, "friendships"))
    return encode_yymmdd(
        count_by(dated_friendships, ["since_date"], "friendships"), "since_date"
    )


def exported_friendship_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the friendships table as CSV and read back the raw lines."""
    output_dir = new_scratch_path(spark, "export")
    write_table_csv(
        load_table(spark, data_dir, "friendships"),
        f"{output_dir}/files",
        f"{output_dir}/rejected",
    )
    return spark.read.text(f"{output_dir}/files").toDF("line")


def saved_access_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the access report as TSV and read back the raw lines."""
    output_dir = new_scratch_path(spark, "report")
    write_result_tsv(
        access_report_lines(spark, data_dir),
        f"{output_dir}/files",
        f"{output_dir}/rejected",
    )
    return spark.read.text(f"{output_dir}/files").toDF("line")

"""Visitor activity spans: (by_who, start_time, end_time, visits), where `start_time` is the larger value.

Gaps are detected between spans rather than individual visits. The size of a visitor's window partition
is therefore bounded by the log's time range, however many visits that visitor has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.operators.filters import drop_nulls


def filter_valid_visits(access_log: DataFrame) -> DataFrame:
    """Drop visits with a null visitor or access time."""
    return drop_nulls(access_log, "by_who", "access_time")


def time_slot(gap: int) -> Column:
    """Bucket `access_time` into the widest slots in which no two visits are more than `gap` minutes apart."""
    return floor_div("access_time", gap + 1)


def build_activity_spans(access_log: DataFrame, gap: int) -> DataFrame:
    """Aggregate visits into one span per visitor and `slot`. Idle time within a span is at most `gap` minutes."""
    visits_by_slot = filter_valid_visits(access_log).groupBy(
        "by_who", time_slot(gap).alias("slot")
    )
    return visits_by_slot.agg(
        F.max("access_time").alias("start_time"),
        F.min("access_time").alias("end_time"),
        F.count("*").alias("visits"),
    )


def with_previous_end(spans: DataFrame) -> DataFrame:
    """Add `previous_end`, the most recent end time among the visitor's earlier spans. Spans may overlap."""
    preceding_window = _chronological_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    return spans.withColumn("previous_end", F.min("end_time").over(preceding_window))


def assign_session_numbers(spans: DataFrame, gap: int) -> DataFrame:
    """Add a 1-based `session_no` and `opens`, true for a first span or one after more than `gap` idle minutes."""
    is_session_start = F.coalesce(
        F.col("previous_end") - F.col("start_time") > gap, F.lit(True)
    )
    cumulative_window = _chronological_window().rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged_spans = with_previous_end(spans).withColumn("opens", is_session_start)
    return flagged_spans.withColumn(
        "session_no", F.count_if("opens").over(cumulative_window)
    )


def _chronological_window():
    return Window.partitionBy("by_who").orderBy(F.desc("start_time"))

"""User activity over time: sessions, absences, active users and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.model import (
    MINUTES_PER_DAY,
    IDLE_MINUTES,
    MINUTES_PER_MONTH,
    MINUTES_PER_QUARTER,
    SESSION_GAP_MINUTES,
)
from kithlens.operators.aggregates import count_by, count_distinct_by, sum_by
from kithlens.operators.joins import left_join_default
from kithlens.operators.ordering import running_totals
from kithlens.operators.spans import (
    build_activity_spans,
    assign_session_numbers,
    time_slot,
    filter_valid_visits,
    with_previous_end,
)
from kithlens.session import small_tasks
from kithlens.storage.scratch import materialize

# Rolling window lengths, in days, for active user counts. Users with no visit in the longest window are inactive.
ACTIVE_PERIOD_DAYS = (1, 7, 30, 90)


def get_visitor_nationalities(profiles: DataFrame) -> DataFrame:
    """Return (by_who, nationality) for joining to the access log."""
    return profiles.select(F.col("id").alias("by_who"), "nationality")


def visit_sessions(access_log: DataFrame, gap: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessionize visits per visitor, numbering oldest first. A session ends after more than `gap` idle minutes.

    The entry page comes from the session's earliest visit, with ties broken by the smaller access id.
    """
    session_slots = assign_session_numbers(
        build_activity_spans(access_log, gap), gap
    ).select(
        "by_who",
        "slot",
        "session_no",
        F.when(F.col("opens"), F.col("start_time")).alias("opened_at"),
    )
    visits = (
        filter_valid_visits(access_log)
        .withColumn("slot", time_slot(gap))
        .join(materialize(session_slots), ["by_who", "slot"])
    )
    page_stats = visits.groupBy("by_who", "session_no", "what_page").agg(
        F.max("access_time").alias("start_time"),
        F.min("access_time").alias("end_time"),
        F.count("*").alias("visits"),
        F.min(
            F.when(F.col("access_time") == F.col("opened_at"), F.col("access_id"))
        ).alias("opening_id"),
    )
    return page_stats.groupBy("by_who", "session_no").agg(
        F.max("start_time").alias("start_time"),
        F.min("end_time").alias("end_time"),
        F.sum("visits").alias("visits"),
        F.count("what_page").alias("distinct_pages"),
        F.min_by("what_page", "opening_id").alias("entry_page"),
    )


def returning_users(
    access_log: DataFrame, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Find each return after more than `idle_minutes` and count distinct visitors to the user's page in that gap."""
    absences = materialize(
        with_previous_end(build_activity_spans(access_log, idle_minutes))
        .select(
            "by_who",
            F.col("previous_end").alias("left_at"),
            F.col("start_time").alias("returned_at"),
        )
        .filter(F.col("left_at") - F.col("returned_at") > idle_minutes)
    )
    inbound_visits = filter_valid_visits(access_log).select(
        F.col("what_page").alias("by_who"),
        F.col("by_who").alias("guest"),
        "access_time",
    )
    is_during_absence = (F.col("access_time") < F.col("left_at")) & (
        F.col("access_time") > F.col("returned_at")
    )
    absence_keys = ["by_who", "left_at"]
    visitor_counts = count_distinct_by(
        inbound_visits.join(absences, "by_who").filter(is_during_absence),
        absence_keys,
        "guest",
        "visitors_while_away",
    )
    return left_join_default(
        absences, visitor_counts, absence_keys, {"visitors_while_away": 0}
    )


def rolling_active_users(access_log: DataFrame) -> DataFrame:
    """Return exact active user counts per `ACTIVE_PERIOD_DAYS` window, plus inactive users, for each day in the log.

    To avoid exploding each visit into every window that contains it, this counts the users entering
    and leaving each window per day and takes a running total of those deltas from the oldest day.
    """
    user_days = (
        filter_valid_visits(access_log)
        .select("by_who", floor_div("access_time", MINUTES_PER_DAY).alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("by_who").orderBy(F.desc("day"))
    max_period = ACTIVE_PERIOD_DAYS[-1]
    day_gaps = user_days.select(
        "day",
        F.least(
            F.col("day") - F.lead("day").over(user_window), F.lit(max_period)
        ).alias("until_next"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )
    user_count = F.col("users")
    entry_event = F.struct(
        F.col("day").alias("days_ago"),
        F.lit(0).alias("span"),
        user_count.alias("change"),
    )
    exit_events = [
        F.struct(
            (F.col("day") - F.least("until_next", F.lit(period))).alias("days_ago"),
            F.lit(period).alias("span"),
            (-user_count).alias("change"),
        )
        for period in ACTIVE_PERIOD_DAYS
    ]
    events = count_by(day_gaps, day_gaps.columns, "users").select(
        "is_first", F.inline(F.array(entry_event, *exit_events))
    )
    delta = F.col("change")
    is_entry = F.col("span") == 0
    deltas = events.select(
        "days_ago",
        F.when(is_entry & F.col("is_first"), delta).alias("newcomers"),
        *[
            F.when(is_entry | (F.col("span") == period), delta).alias(
                f"change_{period}"
            )
            for period in ACTIVE_PERIOD_DAYS
        ],
    )
    active_cols = {
        f"active_{period}": f"change_{period}" for period in ACTIVE_PERIOD_DAYS
    }
    totals = running_totals(
        sum_by(deltas, ["days_ago"]),
        [F.desc("days_ago")],
        {**active_cols, "seen": "newcomers"},
    )
    inactive_count = (F.col("seen") - F.col(f"active_{max_period}")).alias("inactive")
    return totals.filter(F.col("active_1") > 0).select(
        "days_ago", *active_cols, inactive_count
    )


def retention_cohorts(access_log: DataFrame) -> DataFrame:
    """Compute retention per 30-day period, grouping users into cohorts by the period of their first visit."""
    user_periods = (
        filter_valid_visits(access_log)
        .select("by_who", floor_div("access_time", MINUTES_PER_MONTH).alias("period"))
        .distinct()
    )
    cohort = F.max("period").over(Window.partitionBy("by_who"))
    cohort_activity = user_periods.select(
        cohort.alias("cohort"), (cohort - F.col("period")).alias("periods_later")
    )
    return (
        count_by(cohort_activity, ["cohort", "periods_later"], "active_users")
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def activity_cube(profiles: DataFrame, access_log: DataFrame) -> DataFrame:
    """Count visits and distinct visitors by nationality, visit type and 90-day period, with all subtotals.

    `rolled_up` is the grouping id, with bits 4, 2 and 1 set when the respective dimension is rolled up. A visitor has
    one nationality, so counts are additive across nationalities and only type and period are expanded per visitor.
    """
    visits = access_log.select(
        "by_who",
        "access_type",
        floor_div("access_time", MINUTES_PER_QUARTER).alias("period"),
    )
    grouping_sets = [
        ["by_who", *dimensions]
        for dimensions in (["access_type", "period"], ["access_type"], ["period"], [])
    ]
    per_visitor = (
        count_by(visits, visits.columns, "visits")
        .groupingSets(grouping_sets, *visits.columns)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("visits").alias("visits"),
        )
    )
    per_nationality = (
        per_visitor.join(get_visitor_nationalities(profiles), "by_who", "left")
        .groupBy("rolled_up", "nationality", "access_type", "period")
        .agg(F.sum("visits").alias("visits"), F.count("by_who").alias("visitors"))
    )
    with_totals = per_nationality.withColumn(
        "total", F.explode(F.lit([0, 4]))
    ).withColumns(
        {
            "rolled_up": F.col("rolled_up") + F.col("total"),
            "nationality": F.when(F.col("total") == 0, F.col("nationality")),
        }
    )
    with small_tasks(access_log):
        return materialize(
            sum_by(
                with_totals.drop("total"),
                ["rolled_up", "nationality", "access_type", "period"],
            )
        )

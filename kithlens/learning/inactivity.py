"""Predict which users will become inactive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.learning.models import (
    area_under_roc,
    saved_probability,
    train_logistic,
    write_quality,
)
from kithlens.model import MINUTES_PER_DAY
from kithlens.operators.aggregates import min_per_key
from kithlens.operators.joins import left_join_default
from kithlens.operators.spans import filter_valid_visits
from kithlens.plans.reports import friends_per_person
from kithlens.storage.scratch import materialize

# Lookback windows for counting active days, each ending at the prediction cutoff.
LOOKBACK_DAYS = (14, 45, 90, 180, 360)


def predict_inactivity(
    friendships: DataFrame, access_log: DataFrame, folder: str, horizon_days: int = 90
) -> DataFrame:
    """Return the inactivity `risk` and actual outcome over the last `horizon_days` for each earlier visitor.

    The model is trained with a cutoff one horizon earlier, so its labels do not overlap the evaluation
    period. Its metrics are saved alongside two baselines: ranking by idle time, and a constant risk.
    """
    # Offset by one minute so that a visit exactly n days ago falls within the last n days.
    visits = filter_valid_visits(access_log).withColumn(
        "day", floor_div(F.col("access_time") - 1, MINUTES_PER_DAY)
    )
    daily_activity = materialize(
        min_per_key(visits, ["by_who", "day"], "access_time", "latest")
    )
    friend_counts = materialize(
        friends_per_person(friendships).withColumnRenamed("id", "by_who")
    )

    training = _visitor_histories(
        daily_activity.filter(F.col("day") >= horizon_days),
        friend_counts,
        2 * horizon_days,
    )
    train_logistic(training, _features(), F.col("went_idle"), folder)
    risk = saved_probability(_features(), folder).alias("risk")
    scored = materialize(
        _visitor_histories(daily_activity, friend_counts, horizon_days).select(
            "by_who", "went_idle", risk, "idle_days"
        )
    )

    label = F.col("went_idle").cast("double")
    metrics = {
        "area_under_roc": [
            area_under_roc(scored, score_col, "went_idle")
            for score_col in ("risk", "idle_days")
        ],
        "mean_squared_error": scored.agg(
            F.avg((F.col("risk") - label) ** 2), F.var_pop(label)
        ).first(),
    }
    write_quality(access_log.sparkSession, folder, metrics)
    return scored.drop("idle_days")


def _visitor_histories(
    daily_activity: DataFrame, friend_counts: DataFrame, cutoff_days_ago: int
) -> DataFrame:
    """Aggregate each visitor's activity as of the cutoff; `went_idle` means no later visit in `daily_activity`."""
    age = F.col("day") - cutoff_days_ago
    before_cutoff = age >= 0
    histories = daily_activity.groupBy("by_who").agg(
        F.bool_and(before_cutoff).alias("went_idle"),
        (
            F.min(F.when(before_cutoff, F.col("latest"))) / MINUTES_PER_DAY
            - cutoff_days_ago
        ).alias("idle_days"),
        (F.max(age) + 1).alias("tenure_days"),
        F.count_if(before_cutoff).alias("active_days"),
        *[
            F.count_if(before_cutoff & (age < lookback)).alias(f"active_in_{lookback}")
            for lookback in LOOKBACK_DAYS
        ],
    )
    return left_join_default(
        histories.filter(F.col("active_days") > 0),
        friend_counts,
        "by_who",
        {"friend_count": 0},
    )


def _features() -> list[Column]:
    idle_days = F.col("idle_days")
    tenure_days = F.col("tenure_days")
    rate = F.col("active_days") / (tenure_days - idle_days + 30)
    log_counts = [F.log1p(f"active_in_{lookback}") for lookback in LOOKBACK_DAYS]
    return [
        F.log1p(idle_days),
        F.sqrt(idle_days),
        F.log(rate),
        F.sqrt(rate * idle_days),
        F.log1p("friend_count"),
        *log_counts,
    ]

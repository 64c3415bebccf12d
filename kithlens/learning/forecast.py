"""Forecast daily visit counts by access type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.learning.models import write_quality
from kithlens.model import ACCESS_TYPES, MINUTES_PER_DAY
from kithlens.operators.aggregates import sum_by
from kithlens.storage.scratch import ScratchTable, materialize

# Hyperparameter grid: the training window in weeks, and the weight applied to its trend.
HISTORY_WEEKS = (4, 8, 16, 26)
TREND_WEIGHTS = (0.0, 0.5, 1.0)

# The baseline is the simple mean of the same weekday over this many weeks.
BASELINE_WEEKS = 8

NUM_BACKTESTS = 4

# Sentinel window length that selects the entire log.
_WHOLE_LOG = 0


def forecast_daily_visits(
    access_log: DataFrame,
    folder: str,
    horizon_days: int = 28,
    history_weeks: Sequence[int] = HISTORY_WEEKS,
) -> DataFrame:
    """Return `actual` daily visits and an out-of-sample `forecast` per access type for the last `horizon_days`.

    The model is a per-weekday mean plus a linear trend, fitted to the entire log or to one of the
    `history_weeks` windows. Hyperparameters are selected by backtesting on the `NUM_BACKTESTS`
    preceding horizons. Mean absolute error is saved for both the model and the baseline.
    """
    table = ScratchTable(access_log.sparkSession)
    daily = table.store(
        _daily_counts(access_log, (NUM_BACKTESTS + 1) * horizon_days + 7),
        oldest=F.max("days_ago"),
    )
    window_weeks = sorted({_WHOLE_LOG, BASELINE_WEEKS, *history_weeks})
    trials = materialize(
        _backtest_forecasts(daily, horizon_days, window_weeks, table.metrics["oldest"])
    )
    mae = F.avg(F.abs(F.col("forecast") - F.col("actual")))
    backtests = trials.filter(F.col("origin") > horizon_days).groupBy("weeks", "trend")
    best_params = (
        backtests.agg(F.round(mae, 9).alias("error"))
        .orderBy("error", "trend", "weeks")
        .first()
    )

    def get_holdout_forecast(weeks: int, trend: float) -> DataFrame:
        return trials.filter(
            (F.col("origin") == horizon_days)
            & (F.col("weeks") == weeks)
            & (F.col("trend") == trend)
        )

    selected = get_holdout_forecast(best_params.weeks, best_params.trend)
    baseline = get_holdout_forecast(BASELINE_WEEKS, 0.0)
    metrics = {
        "mean_absolute_error": [
            forecast.agg(mae).first()[0] for forecast in (selected, baseline)
        ]
    }
    write_quality(access_log.sparkSession, folder, metrics)
    return selected.select("access_type", "days_ago", "actual", "forecast")


def _daily_counts(access_log: DataFrame, num_days: int) -> DataFrame:
    """Return daily visit counts as (access_type, days_ago, actual), zero-filling gaps in the last `num_days`."""
    visits = access_log.filter(
        (F.col("access_time") >= 0) & F.col("access_type").isin(*ACCESS_TYPES)
    )
    visits = visits.select(
        "access_type",
        floor_div("access_time", MINUTES_PER_DAY).alias("days_ago"),
        F.lit(1).alias("actual"),
    )
    calendar = access_log.sparkSession.range(num_days).select(
        F.explode(F.lit(list(ACCESS_TYPES))), "id", F.lit(0)
    )
    return sum_by(visits.union(calendar), ["access_type", "days_ago"])


def _backtest_forecasts(
    daily: DataFrame, horizon_days: int, window_weeks: list[int], oldest_day: int
) -> DataFrame:
    """Forecast with every hyperparameter combination from every `origin`, the latest day of its training window.

    Occurrences of a weekday are evenly spaced, so the least-squares fit needs no rows for days without visits.
    """
    origins = [horizon_days * (fold + 1) for fold in range(NUM_BACKTESTS + 1)]
    days = (
        daily.withColumn("weekday", F.col("days_ago") % 7)
        .withColumn("origin", F.explode(F.lit(origins)))
        .withColumn("weeks", F.explode(F.lit(window_weeks)))
    )
    age = F.col("days_ago") - F.col("origin")
    series_keys = ["access_type", "origin", "weeks"]
    latest_day = F.col("origin") + age % 7
    n = F.col("n")
    available_weeks = F.floor((oldest_day - latest_day) / 7) + 1
    fitted = (
        days.withColumn(
            "n",
            F.when(F.col("weeks") == _WHOLE_LOG, available_weeks)
            .otherwise(F.col("weeks"))
            .cast("double"),
        )
        .filter((age >= 0) & (age < 7 * n))
        .withColumn("centre", latest_day + 7 * (n - 1) / 2)
        .groupBy(*series_keys, "weekday", "n", "centre")
        .agg(
            (F.sum("actual") / n).alias("level"),
            F.try_divide(
                F.sum(F.expr("actual * (days_ago - centre)")), 49 * n * (n * n - 1) / 12
            ).alias("slope"),
        )
        .withColumn(
            "slope",
            F.coalesce(
                F.avg("slope").over(Window.partitionBy(series_keys)), F.lit(0.0)
            ),
        )
        .withColumn("trend", F.explode(F.lit(list(TREND_WEIGHTS))))
    )
    forecast = F.col("level") + F.col("trend") * F.col("slope") * (
        F.col("days_ago") - F.col("centre")
    )
    horizon_rows = days.filter(age.between(-horizon_days, -1)).join(
        fitted, [*series_keys, "weekday"]
    )
    return horizon_rows.withColumn("forecast", F.greatest(forecast, F.lit(0.0)))

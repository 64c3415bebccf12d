"""Visitor behaviour segmentation and anomaly scoring."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.graph.network import FriendGraph
from kithlens.model import BEFRIENDED, LIKED, NOTED, REPORTED, VIEWED
from kithlens.operators.aggregates import count_by, count_distinct_by
from kithlens.operators.filters import drop_nulls
from kithlens.operators.joins import left_join_default
from kithlens.operators.spans import filter_valid_visits
from kithlens.sources.tables import save_table
from kithlens.storage.folders import raise_if_exists
from kithlens.storage.scratch import materialize

ACCESS_SHARE_FEATURES = {
    "share_view": VIEWED,
    "share_note": NOTED,
    "share_add": BEFRIENDED,
    "share_report": REPORTED,
    "share_like": LIKED,
}

BURST_MINUTES = 10

# Z-score of the 90th percentile of a normal distribution.
NORMAL_P90 = 1.2816

# Minimum standard deviation of the log-count signals, so a near-constant signal cannot inflate the score.
MIN_SPREAD = 0.25


def segment_users(
    access_log: DataFrame,
    folder: str,
    segments: int = 5,
    restarts: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each visitor's shares of the five access types and assign a k-means `segment` from them.

    Saves the lowest-cost model of `restarts` runs to `<folder>/model`, and each segment's centroid and
    size to `<folder>/segments`. If all visitors have identical shares, there is one segment and no model.
    """
    raise_if_exists(access_log.sparkSession, f"{folder}/model")
    shares = [
        (F.count_if(F.col("access_type") == access_type) / F.count("*")).alias(name)
        for name, access_type in ACCESS_SHARE_FEATURES.items()
    ]
    visitors = materialize(
        drop_nulls(access_log, "by_who").groupBy("by_who").agg(*shares)
    )
    features = array_to_vector(F.array(*ACCESS_SHARE_FEATURES))
    points = materialize(
        count_by(visitors, list(ACCESS_SHARE_FEATURES), "users")
    ).withColumn("features", features)
    if points.count() > 1:
        kmeans = KMeans(
            k=segments, weightCol="users", predictionCol="segment", maxIter=30, tol=1e-3
        )
        models = [kmeans.setSeed(seed + run).fit(points) for run in range(restarts)]
        min(models, key=lambda candidate: candidate.summary.trainingCost).save(
            f"{folder}/model"
        )
        model = KMeansModel.load(f"{folder}/model")
        assignments = model.transform(visitors.withColumn("features", features)).drop(
            "features"
        )
    else:
        assignments = visitors.withColumn("segment", F.lit(0))
    centroid = [F.avg(name).alias(name) for name in ACCESS_SHARE_FEATURES]
    save_table(
        assignments.groupBy("segment").agg(F.count("*").alias("users"), *centroid),
        f"{folder}/segments",
    )
    return assignments


def score_unusual_visitors(
    graph: FriendGraph, access_log: DataFrame, folder: str, threshold: float = 6.0
) -> DataFrame:
    """Return each visitor's activity counts and an anomaly `score`, in standard deviations above the baseline.

    The baseline is each signal's median and spread over all visitors, which is robust to a few outliers.
    It is saved to `<folder>/model`. `main_signal` names the signal with the highest z-score, and
    `is_unusual` is true if the score is at least `threshold`.
    """
    visitors = materialize(_visitor_counts(graph, access_log))
    signals = _anomaly_signals()
    quantiles = visitors.agg(
        *[
            F.percentile_approx(signal, [0.5, 0.9]).alias(name)
            for name, signal in signals.items()
        ]
    )
    baseline = save_table(quantiles, f"{folder}/model").first()

    z_scores = {}
    for name, signal in signals.items():
        median, p90 = baseline[name] or (0.0, 0.0)
        z_scores[name] = F.greatest(
            (signal - median) / max((p90 - median) / NORMAL_P90, MIN_SPREAD), F.lit(0.0)
        )
    top_signal = F.greatest(
        *[
            F.struct(z_scores[name].alias("excess"), F.lit(name).alias("name"))
            for name in signals
        ]
    )
    return visitors.withColumn(
        "score", F.sqrt(sum(z_score**2 for z_score in z_scores.values()))
    ).withColumns(
        {
            "main_signal": F.when(F.col("score") > 0, top_signal["name"]),
            "is_unusual": F.col("score") >= threshold,
        }
    )


def _anomaly_signals() -> dict[str, Column]:
    """Return signals for crawlers (high volume, few repeat visits) and spammers (contacting non-friends, bursts)."""
    return {
        "volume": F.log1p("visits"),
        "roaming": F.log1p(F.col("stranger_pages") ** 2 / F.col("visits")),
        "cold_contact": F.log1p("strangers_contacted"),
        "burst": F.log1p("largest_burst"),
    }


def _visitor_counts(graph: FriendGraph, access_log: DataFrame) -> DataFrame:
    has_contact = F.bool_or(F.col("access_type").isin(NOTED, BEFRIENDED, REPORTED))
    pairs = (
        drop_nulls(access_log, "by_who")
        .groupBy("by_who", "what_page")
        .agg(F.count("*").alias("visits"), has_contact.alias("contacted"))
    )
    pairs = graph.mark_friends(pairs, "by_who", "what_page")
    is_stranger = ~F.col("are_friends") & (F.col("by_who") != F.col("what_page"))
    visitors = pairs.groupBy("by_who").agg(
        F.sum("visits").alias("visits"),
        F.count_if(is_stranger).alias("stranger_pages"),
        F.count_if(is_stranger & F.col("contacted")).alias("strangers_contacted"),
    )
    windowed_visits = filter_valid_visits(access_log).withColumn(
        "slot", floor_div("access_time", BURST_MINUTES)
    )
    page_counts = count_distinct_by(
        windowed_visits, ["by_who", "slot"], "what_page", "pages"
    )
    bursts = page_counts.groupBy("by_who").agg(F.max("pages").alias("largest_burst"))
    return left_join_default(visitors, bursts, "by_who", {"largest_burst": 0})

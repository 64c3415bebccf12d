"""Recommend pages that a user has not visited yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.graph.network import FriendGraph
from kithlens.learning.models import (
    saved_margins,
    saved_probability,
    train_logistic,
    write_quality,
)
from kithlens.model import MINUTES_PER_QUARTER
from kithlens.operators.joins import multi_left_join, union_all
from kithlens.operators.ordering import with_row_number, top_k_per_group
from kithlens.operators.spans import filter_valid_visits
from kithlens.session import estimate_num_partitions
from kithlens.storage.scratch import materialize

PAIR_KEYS = ["by_who", "what_page"]

# Each visitor's range of the popularity ranking is distributed across tasks in chunks of this many pages.
RANKS_PER_PIECE = 10_000


def recommend_pages(
    graph: FriendGraph,
    access_log: DataFrame,
    folder: str,
    k: int = 10,
    horizon: int = MINUTES_PER_QUARTER,
) -> DataFrame:
    """Recommend each visitor's top `k` unvisited pages, based on visits more than `horizon` minutes old.

    The ranker is trained on first visits from one horizon earlier. Candidates are the pages of friends,
    the pages of the user's own visitors, and the most popular pages. Pages unconnected to a user rank in
    the same order for all users, so scoring the top of that ranking is equivalent to scoring every page.
    The hit count on the held-out newer visits is saved alongside a popularity baseline.
    """
    access_time = F.col("access_time")
    pairs = materialize(
        filter_valid_visits(access_log)
        .filter(F.col("by_who") != F.col("what_page"))
        .groupBy(PAIR_KEYS)
        .agg(F.max(access_time).alias("first_visit"))
    )
    training_pairs = pairs.filter(F.col("first_visit") > horizon)
    train_logistic(
        _generate_candidates(graph, training_pairs, 2 * horizon, horizon, k),
        _features(),
        F.col("hit"),
        folder,
    )

    score = saved_probability(_features(), folder).alias("score")
    candidates = _generate_candidates(
        graph, pairs, horizon, horizon, k, *saved_margins(_features(), folder)
    )
    scored = materialize(candidates.select(*PAIR_KEYS, score, "popularity_rank", "hit"))
    recommended = materialize(
        top_k_per_group(scored, ["by_who"], [F.desc("score"), "what_page"], k)
    )
    baseline = top_k_per_group(scored, ["by_who"], ["popularity_rank"], k)
    write_quality(
        graph.spark,
        folder,
        {"hits": [df.filter("hit").count() for df in (recommended, baseline)]},
    )
    return recommended.select("by_who", "place", "what_page", "score")


def _generate_candidates(
    graph: FriendGraph,
    pairs: DataFrame,
    cutoff: int,
    horizon: int,
    k: int,
    margin: Column | None = None,
) -> DataFrame:
    """Generate candidates and their features as of `cutoff` minutes ago; `hit` flags a later visit in `pairs`.

    Given a model's `margin`, include every page that the model could rank in a visitor's top `k`.
    """
    history = pairs.filter(F.col("first_visit") > cutoff)
    recent_count = F.count_if(F.col("first_visit") <= cutoff + horizon)
    pages = history.groupBy("what_page").agg(
        F.count("*").alias("audience"), recent_count.alias("new_audience")
    )
    pages = materialize(
        with_row_number(pages, [F.desc("audience"), "what_page"], "popularity_rank")
    )
    visitors = history.groupBy("by_who").agg(
        F.count("*").alias("pages"), recent_count.alias("new_pages")
    )
    friend_counts = graph.degrees.withColumnRenamed("id", "by_who")
    audience_sizes = pages.select("what_page", "audience").toDF("by_who", "guests")
    visitors = materialize(
        multi_left_join(
            visitors,
            [friend_counts, audience_sizes],
            "by_who",
            {"friends": 0, "guests": 0},
        )
    )

    # Take enough ranks to leave k after excluding the visitor's own page and those already visited.
    max_rank = F.col("pages") + k + 1
    top_pages = _top_ranked_pages(visitors, pages, "popularity_rank", max_rank)
    if margin is not None:
        unpersonalized = pages.withColumns(
            dict.fromkeys(
                ["friend", "guest", "pages", "new_pages", "friends"], F.lit(0)
            )
        )
        model_ranking = with_row_number(
            unpersonalized, [margin.desc(), "what_page"], "rank"
        )
        top_pages = top_pages.union(
            _top_ranked_pages(
                visitors,
                model_ranking,
                "rank",
                max_rank + F.col("friends") + F.col("guests"),
            )
        )
    signals = union_all(
        [
            top_pages.withColumn("reason", F.lit("leading")),
            graph.links.toDF(*PAIR_KEYS).withColumn("reason", F.lit("friend")),
            history.select("what_page", "by_who")
            .toDF(*PAIR_KEYS)
            .withColumn("reason", F.lit("guest")),
            pairs,
        ]
    )
    candidates = signals.groupBy(PAIR_KEYS).agg(
        F.count("reason").alias("reasons"),
        F.count_if(F.col("reason") == "friend").alias("friend"),
        F.count_if(F.col("reason") == "guest").alias("guest"),
        F.max("first_visit").alias("first_visit"),
    )
    is_new = F.coalesce(F.col("first_visit") <= cutoff, F.lit(True)) & (
        F.col("by_who") != F.col("what_page")
    )
    return (
        candidates.filter((F.col("reasons") > 0) & is_new)
        .select(
            *PAIR_KEYS, "friend", "guest", F.col("first_visit").isNotNull().alias("hit")
        )
        .join(pages, "what_page")
        .join(visitors, "by_who")
    )


def _top_ranked_pages(
    visitors: DataFrame, pages: DataFrame, rank_col: str, max_rank: Column
) -> DataFrame:
    """Return (by_who, what_page), pairing each visitor with the pages ranked up to that visitor's `max_rank`.

    Spark estimates the exploded rows to be no larger than `visitors` and would broadcast them.
    Both joins therefore use explicit hints, and only the first chunk of the ranking is broadcast.
    """
    chunk_start = F.col("first")
    ranking = pages.select(rank_col, "what_page")
    num_partitions = estimate_num_partitions(
        visitors.sparkSession, visitors.agg(F.sum(max_rank)).first()[0] or 0
    )
    chunks = visitors.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_PIECE)))
    )
    ranks = F.explode(
        F.sequence(chunk_start, F.least(max_rank, chunk_start + RANKS_PER_PIECE - 1))
    ).alias(rank_col)
    first_chunk = F.broadcast(ranking.filter(F.col(rank_col) <= RANKS_PER_PIECE))
    return union_all(
        chunks.filter(condition)
        .repartition(num_partitions, "by_who", "first")
        .select("by_who", ranks)
        .join(lookup, rank_col)
        .select(PAIR_KEYS)
        for condition, lookup in (
            (chunk_start == 1, first_chunk),
            (chunk_start > 1, ranking.hint("merge")),
        )
    )


def _features() -> list[Column]:
    is_friend = F.col("friend")
    visited_by_owner = F.col("guest")
    log_counts = [
        F.log1p(name)
        for name in ("audience", "new_audience", "pages", "new_pages", "friends")
    ]
    return [
        is_friend,
        visited_by_owner,
        is_friend * visited_by_owner,
        *log_counts,
        *[is_friend * x for x in log_counts],
    ]

"""Link prediction and edge classification for the friendship graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.functions.draws import random_uniform
from kithlens.functions.fields import fingerprint
from kithlens.graph.network import FriendGraph
from kithlens.graph.triangles import mutual_friends
from kithlens.learning.models import (
    accuracies,
    saved_margins,
    saved_probability,
    train_logistic,
    write_quality,
)
from kithlens.model import FRIENDSHIP_KINDS
from kithlens.operators.aggregates import count_by
from kithlens.operators.edges import with_ordered_endpoints
from kithlens.operators.joins import left_join_default
from kithlens.operators.ordering import top_k_per_group
from kithlens.operators.overlap import HUB_SIZE, top_overlaps_by_attributes
from kithlens.session import small_tasks
from kithlens.storage.scratch import materialize

PAIR_KEYS = ["low_id", "high_id"]
MATCH_FEATURES = ["same_surname", "same_nationality", "same_hobby"]

# Fraction of known edges masked during training to serve as positive examples.
HOLDOUT_FRACTION = 0.1

# The baseline only ranks candidates with at least this many mutual friends.
BASELINE_MIN_MUTUAL = 2


def with_match_features(
    pairs: DataFrame, profiles: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Add `MATCH_FEATURES` for the ids in `left_key` and `right_key`; false where a profile or value is missing."""
    attributes = _traits(profiles).select("id", F.struct(*MATCH_FEATURES))
    joined = pairs.join(attributes.toDF(left_key, "of_a"), left_key, "left").join(
        attributes.toDF(right_key, "of_b"), right_key, "left"
    )
    match_cols = [
        F.coalesce(F.col("of_a")[name] == F.col("of_b")[name], F.lit(False)).alias(name)
        for name in MATCH_FEATURES
    ]
    return joined.select(*pairs.columns, *match_cols)


def predict_friendships(
    profiles: DataFrame,
    friendships: DataFrame,
    folder: str,
    k: int = 10,
    held_out_year: int = 2023,
    seed: int = 0,
) -> DataFrame:
    """Predict each person's `k` most likely new friends, holding out friendships that began in `held_out_year`.

    The score increases with the mutual friend count and with each match feature, so the top results from
    `friend_candidates` are also the top results among all friends of friends. The hit count on the
    held-out pairs is saved alongside a baseline that ranks by mutual friend count alone.
    """
    edges = with_ordered_endpoints(friendships, "person_a", "person_b")
    pairs = materialize(
        edges.groupBy(PAIR_KEYS).agg(
            F.bool_and(_began_in(held_out_year)).alias("hidden")
        )
    )
    training_pairs = pairs.filter(~F.col("hidden")).withColumn(
        "hidden", random_uniform(seed, "hide", *PAIR_KEYS) < HOLDOUT_FRACTION
    )
    train_logistic(
        _build_examples(training_pairs, profiles, k),
        _link_features(),
        F.col("hit"),
        folder,
        least_weight=1e-3,
    )

    scored = _build_examples(pairs, profiles, k).withColumn(
        "score", saved_probability(_link_features(), folder)
    )
    scored = materialize(
        scored.select("user_id", "candidate_id", "score", "mutual_count", "hit")
    )
    predictions = materialize(
        top_k_per_group(scored, ["user_id"], [F.desc("score"), "candidate_id"], k)
    )
    baseline_candidates = scored.filter(F.col("mutual_count") >= BASELINE_MIN_MUTUAL)
    baseline = top_k_per_group(
        baseline_candidates, ["user_id"], [F.desc("mutual_count"), "candidate_id"], k
    )
    hits = [df.filter("hit").count() for df in (predictions, baseline)]
    write_quality(profiles.sparkSession, folder, {"hits": hits})
    return predictions.select("user_id", "place", "candidate_id", "score")


def friend_candidates(
    graph: FriendGraph,
    profiles: DataFrame,
    k: int,
    hub_size: int = HUB_SIZE,
    likenesses: bool = False,
) -> DataFrame:
    """Return (user_id, candidate_id, mutual_count) for friends of friends who could rank in a person's top `k`.

    For each combination of match features, keep the `k` matching candidates with the most mutual friends.
    Every other candidate is dominated by `k` people with at least the same matches and as many mutual friends.
    If `likenesses` is true, also include the `MATCH_FEATURES` columns.
    """
    links = graph.links.toDF("item", "tag")
    attributes = _traits(profiles).withColumnRenamed("id", "item")
    candidates = top_overlaps_by_attributes(
        links, attributes, k, 1, graph.links, hub_size
    )
    candidates = candidates.withColumnsRenamed(
        {"item": "user_id", "other": "candidate_id", "shared": "mutual_count"}
    )
    match_cols = [
        (F.getbit("alike", F.lit(bit)) == 1).alias(name)
        for bit, name in enumerate(MATCH_FEATURES)
    ]
    return candidates.select(
        "user_id", "candidate_id", "mutual_count", *(match_cols if likenesses else [])
    )


def _traits(profiles: DataFrame) -> DataFrame:
    """Return each profile id with fingerprints of the attributes compared by `MATCH_FEATURES`."""
    attributes = (
        F.substring_index(F.trim("name"), " ", -1),
        F.col("nationality"),
        F.col("hobby"),
    )
    return profiles.select(
        "id",
        *[
            fingerprint(attribute).alias(name)
            for name, attribute in zip(MATCH_FEATURES, attributes)
        ],
    )


def _build_examples(pairs: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    """Build candidates and their features from the pairs that are not `hidden`; `hit` flags the hidden pairs."""
    graph = FriendGraph(pairs.filter(~F.col("hidden")))
    candidates = friend_candidates(graph, profiles, k, likenesses=True)
    examples = candidates.join(graph.degrees.toDF("user_id", "friends"), "user_id")
    positives = pairs.filter("hidden").withColumnRenamed("hidden", "hit")
    return left_join_default(
        with_ordered_endpoints(examples, "user_id", "candidate_id"),
        positives,
        PAIR_KEYS,
        {"hit": False},
    )


def _link_features() -> list[Column]:
    """Return features that increase with link probability. Mutual friends matter more for low-degree users."""
    return [F.log("mutual_count"), -F.log("friends"), *map(F.col, MATCH_FEATURES)]


def classify_friendships(
    profiles: DataFrame, friendships: DataFrame, folder: str, held_out_year: int = 2023
) -> DataFrame:
    """Return the `predicted` kind of each friendship between two people, with its `label` if that is a known kind.

    Rows from `held_out_year` are excluded from training. Accuracy on them is saved alongside a
    majority-class baseline, computed separately for pairs with and without a mutual friend.
    """
    graph = FriendGraph.of(friendships)
    label = F.when(
        F.col("description").isin(*FRIENDSHIP_KINDS), F.col("description")
    ).alias("label")
    edges = with_ordered_endpoints(friendships, "person_a", "person_b").select(
        "rel_id", *PAIR_KEYS, label, _began_in(held_out_year).alias("held_out")
    )
    with small_tasks(graph.links):
        edges = with_match_features(edges, profiles, "high_id", "low_id").join(
            mutual_friends(graph, with_degrees=True), PAIR_KEYS
        )
        edges = materialize(
            edges.drop(*PAIR_KEYS).withColumn("has_mutual", F.col("mutual_count") > 0)
        )
    training = edges.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    classes = F.lit(list(FRIENDSHIP_KINDS))
    label_index = F.array_position(classes, F.col("label")) - 1
    train_logistic(
        training, _kind_features(), label_index, folder, len(FRIENDSHIP_KINDS)
    )

    argmax_position = F.array_position("margins", F.array_max("margins")).cast("int")
    scored = edges.withColumn(
        "margins", F.array(*saved_margins(_kind_features(), folder))
    )
    scored = scored.withColumn("predicted", F.element_at(classes, argmax_position))

    majority_classes = top_k_per_group(
        count_by(training, ["has_mutual", "label"]),
        ["has_mutual"],
        [F.desc("n"), "label"],
        1,
    )
    baseline = F.broadcast(
        majority_classes.select("has_mutual", F.col("label").alias("commonest"))
    )
    holdout = scored.filter("held_out").join(baseline, "has_mutual", "left")
    write_quality(
        graph.spark,
        folder,
        {"accuracy": accuracies(holdout, "label", "predicted", "commonest")},
    )
    return scored.select("rel_id", "label", "held_out", "predicted")


def _kind_features() -> list[Column]:
    """Return features bucketed coarsely so that any number of friendships reduces to a few thousand weighted examples."""
    mutual_flags = [
        F.col("mutual_count") >= threshold for threshold in (1, 2, 4, 8, 16)
    ]
    overlap_flags = [
        F.coalesce(F.col("overlap") >= threshold, F.lit(False))
        for threshold in (0.05, 0.15, 0.3)
    ]
    degree_buckets = [
        F.floor(F.log2(func("friends_a", "friends_b")))
        for func in (F.least, F.greatest)
    ]
    return [*mutual_flags, *overlap_flags, *degree_buckets, *map(F.col, MATCH_FEATURES)]


def _began_in(year: int) -> Column:
    return F.coalesce(
        F.col("since_yymmdd").rlike(rf"\A{year % 100:02d}[0-9]{{4}}\z"), F.lit(False)
    )

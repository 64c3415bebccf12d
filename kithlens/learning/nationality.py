"""Infer nationalities to impute missing values and cross-check stated ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlens.functions.fields import fingerprint
from kithlens.graph.network import FriendGraph
from kithlens.graph.triangles import mutual_friends
from kithlens.learning.models import accuracies, write_quality
from kithlens.operators.aggregates import count_by, sum_by
from kithlens.operators.filters import drop_nulls
from kithlens.operators.ordering import top_k, top_k_per_group
from kithlens.storage.scratch import materialize


def infer_nationality(
    profiles: DataFrame, graph: FriendGraph, folder: str
) -> DataFrame:
    """Return each profile's stated `nationality` and its leave-one-out `predicted` value.

    Each friend's vote is weighted by the estimated probability that friends of that closeness share a
    nationality. Without votes, the prediction falls back to the mode for the hobby, then the global mode.
    The model consists only of counts, so a profile's own contribution is subtracted exactly before
    predicting. Accuracy is saved alongside an unweighted-vote baseline.
    """
    people = profiles.select(
        "id", "nationality", fingerprint(F.col("hobby")).alias("hobby")
    )
    labelled = drop_nulls(people, "nationality")
    top_counts = F.collect_list(F.struct("n", "nationality"))
    per_hobby = count_by(labelled.dropna(), ["hobby", "nationality"])
    per_hobby = top_k_per_group(
        per_hobby, ["hobby"], [F.desc("n"), "nationality"], 2
    ).groupBy("hobby")
    overall = top_k(count_by(labelled, ["nationality"]), "n", 2, "nationality").agg(
        top_counts
    )
    predicted = F.coalesce(
        "voted", _leave_one_out_mode("for_hobby"), _leave_one_out_mode("overall")
    )
    predictions = materialize(
        people.join(
            materialize(per_hobby.agg(top_counts.alias("for_hobby"))), "hobby", "left"
        )
        .withColumn("overall", overall.scalar())
        .join(_neighbour_votes(people, graph), "id", "left")
        .select("id", "nationality", predicted.alias("predicted"), "majority")
    )
    write_quality(
        graph.spark,
        folder,
        {"accuracy": accuracies(predictions, "nationality", "predicted", "majority")},
    )
    return predictions.drop("majority")


def _neighbour_votes(people: DataFrame, graph: FriendGraph) -> DataFrame:
    """Return (id, voted, majority): the winners of the weighted and unweighted votes among each person's friends."""
    edges = (
        mutual_friends(graph)
        .join(people.toDF("low_id", "low", "low_hobby"), "low_id")
        .join(people.toDF("high_id", "high", "high_hobby"), "high_id")
    )
    same_hobby = F.coalesce(F.col("low_hobby") == F.col("high_hobby"), F.lit(False))
    closeness = 2 * F.floor(F.log2(F.col("mutual_count") + 1)) + same_hobby.cast("int")
    both_directions = F.stack(
        F.lit(2), "low_id", "low", "high", "high_id", "high", "low"
    ).alias("id", "own", "vote")
    votes = edges.select(closeness.alias("closeness"), both_directions).filter(
        F.col("vote").isNotNull()
    )
    votes = materialize(count_by(votes, votes.columns, "votes"))

    labelled_votes = F.when(F.col("own").isNotNull(), F.col("votes")).otherwise(0)
    matching_votes = F.when(F.col("own") == F.col("vote"), F.col("votes")).otherwise(0)
    closeness_stats = sum_by(
        votes.select(
            "closeness", labelled_votes.alias("judged"), matching_votes.alias("agreed")
        ),
        ["closeness"],
    )
    window = Window.partitionBy("id", "closeness")
    # An edge between two labelled profiles is counted twice, once in each direction.
    own_matching, own_labelled = (
        2 * F.sum(vote_count).over(window)
        for vote_count in (matching_votes, labelled_votes)
    )
    match_probability = (F.col("agreed") - own_matching + 1) / (
        F.col("judged") - own_labelled + 2
    )
    # Integer sums are order-independent, which keeps tie-breaking deterministic.
    weight = (F.ceil(1000 * match_probability) * F.col("votes")).alias("weight")
    # Safe to broadcast: there are at most 128 closeness buckets.
    weighted_votes = votes.join(F.broadcast(closeness_stats), "closeness").select(
        "id", "vote", "votes", weight
    )
    totals = sum_by(weighted_votes, ["id", "vote"])
    return totals.groupBy("id").agg(
        F.min(F.struct(-F.col("weight"), "vote"))["vote"].alias("voted"),
        F.min(F.struct(-F.col("votes"), "vote"))["vote"].alias("majority"),
    )


def _leave_one_out_mode(top_counts_col: str) -> Column:
    """Return the most frequent nationality from the top two (n, nationality) entries, excluding the current profile."""

    def exclude_self(entry: Column) -> Column:
        own_count = entry["nationality"].eqNullSafe(F.col("nationality")).cast("int")
        return F.struct(
            (own_count - entry["n"]).alias("negated"),
            entry["nationality"].alias("nationality"),
        )

    top_entry = F.array_min(F.transform(top_counts_col, exclude_self))
    return F.when(top_entry["negated"] < 0, top_entry["nationality"])

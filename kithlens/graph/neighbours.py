"""Neighbourhood metrics: friend degree statistics, friend suggestions and Jaccard similarity."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.functions.draws import random_bits, derive_hash_seeds, hash_ids
from kithlens.graph.circles import AdjacencyPartition
from kithlens.graph.network import FriendGraph
from kithlens.graph.triangles import with_mutual_count
from kithlens.operators.aggregates import count_by, min_per_key
from kithlens.operators.overlap import HUB_SIZE, top_overlaps
from kithlens.operators.packed import BlockData, block_id_column, group_by_block, pack
from kithlens.session import small_tasks, estimate_num_partitions
from kithlens.storage.scratch import materialize

# Target number of prefix matches aggregated per task.
MATCHES_PER_TASK = 3_000_000


def popular_among_friends(graph: FriendGraph) -> DataFrame:
    """Return each user's degree, their friends' mean degree and the number of friends with a higher degree."""
    user_stats = (
        _links_with_degrees(graph)
        .groupBy("id", "friends")
        .agg(
            F.sum("friend_size").alias("total"),
            F.count_if(F.col("friend_size") > F.col("friends")).alias(
                "better_connected"
            ),
        )
    )
    mean = (F.col("total") / F.col("friends")).alias("friends_mean")
    return user_stats.select(
        "id",
        "friends",
        mean,
        "better_connected",
        F.expr("friends > total div friends as is_popular"),
    )


def friend_suggestions(
    graph: FriendGraph, k: int = 10, min_mutual: int = 2, hub_size: int = HUB_SIZE
) -> DataFrame:
    """Return each user's top `k` non-friends by mutual friend count, requiring at least `min_mutual`."""
    suggestions = top_overlaps(
        graph.links.toDF("item", "tag"), k, min_mutual, graph.links, hub_size
    )
    return suggestions.toDF("user_id", "place", "suggested_id", "mutual_count")


def similar_users(
    graph: FriendGraph,
    min_friends: int = 5,
    min_similarity: float = 0.5,
    hub_size: int = HUB_SIZE,
) -> DataFrame:
    """Return user pairs whose friend sets have a Jaccard similarity of at least `min_similarity`.

    Uses prefix filtering, which has no false negatives: with friend lists sorted by ascending degree,
    two similar users must share a friend in the prefixes of their lists. Users are therefore joined
    on those low-degree friends only, and exact similarity is computed for the remaining candidates.
    """
    with small_tasks(graph.links):
        return materialize(
            UserSimilarityJoin(graph, min_friends, min_similarity, hub_size).pairs()
        )


def group_identical_neighbours(graph: FriendGraph, min_friends: int) -> DataFrame:
    """Return (id, first) for users with at least `min_friends` friends.

    `first` is the smallest id with an identical friend set, compared by a 128-bit hash.
    """
    hash_seeds = [
        hash_seed
        for seed in range(2)
        for hash_seed in derive_hash_seeds(graph.spark, seed, ["friend set"])
    ]

    def hash_friend_sets(part: AdjacencyPartition) -> dict:
        starts = np.cumsum(part.friends + 1) - part.friends - 1
        # Each adjacency list includes its owner, so XOR the owner's hash again to cancel it out.
        low, high = (
            (
                np.bitwise_xor.reduceat(hash_ids(part.members, seed), starts)
                ^ hash_ids(part.ids, seed)
            ).view(np.int64)
            for seed in hash_seeds
        )
        return {"id": part.ids, "friends": part.friends, "low": low, "high": high}

    schema = "id bigint, friends bigint, low bigint, high bigint"
    signatures = graph.circles.rows(
        hash_friend_sets, schema, graph.circles.tables("members")
    )
    signatures = materialize(signatures.filter(F.col("friends") >= min_friends))
    join_keys = signatures.columns[1:]
    return signatures.join(
        materialize(min_per_key(signatures, join_keys, "id", "first")), join_keys
    ).select("id", "first")


class UserSimilarityJoin:
    """Prefix-filtered similarity self-join used by `similar_users`.

    If given, `people` restricts which ids are compared. Their full friend sets are still used.
    """

    def __init__(
        self,
        graph: FriendGraph,
        min_friends: int,
        min_similarity: float,
        hub_size: int = HUB_SIZE,
        people: DataFrame | None = None,
    ):
        if not 0 < min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")
        self._graph = graph
        self._min_similarity = min_similarity
        self._hub_size = hub_size
        prefixes = _prefixes(graph, min_similarity, hub_size).filter(
            F.col("friends") >= min_friends
        )
        prefixes = (
            prefixes if people is None else prefixes.join(people, "id", "left_semi")
        )
        friends = F.inline(F.arrays_zip("friend", "friend_size"))
        self._prefixes = materialize(
            prefixes.select("id", "friends", friends, "as_larger", "as_smaller")
        )

    def pairs(self, labels: DataFrame | None = None) -> DataFrame:
        """Return (low_id, high_id, similarity) for similar pairs that do not share a label in `labels` (id, label).

        For each prefix friend, rows with the most frequent label are never joined to each other, so a
        large group with a single label has linear cost.
        """
        if labels is None:
            flagged = self._prefixes.withColumns(
                {"label": F.col("id"), "settled": F.lit(False)}
            )
        else:
            labelled = self._prefixes.join(labels, "id", "left").withColumn(
                "label", F.coalesce("label", "id")
            )
            labelled = materialize(labelled)
            counts = count_by(labelled, ["friend", "label"])
            top_labels = materialize(
                counts.groupBy("friend").agg(F.max_by("label", "n").alias("largest"))
            )
            flagged = labelled.join(top_labels, "friend").withColumn(
                "settled", F.col("label") == F.col("largest")
            )
            flagged = materialize(flagged)
        return self._verified(
            _prefix_matches(flagged, self._min_similarity, self._hub_size)
        )

    def leader_pairs(self, size_threshold: int) -> DataFrame:
        """Return a subset of `pairs` at linear cost.

        Where more than `size_threshold` users share a prefix friend, each is compared with one group leader.
        """
        hot_prefixes = self._prefixes.filter(F.col("friend_size") > size_threshold)
        leader = F.min_by(
            F.struct("id", "friends"), random_bits(0, "leader", "id")
        ).alias("leader")
        large_groups = (
            hot_prefixes.groupBy("friend")
            .agg(leader, F.count("*").alias("n"))
            .filter(F.col("n") > size_threshold)
        )
        with_leader = hot_prefixes.join(materialize(large_groups), "friend").filter(
            F.col("id") != F.col("leader.id")
        )
        candidates = with_leader.select(
            *_ordered_pair_columns(F.struct("id", "friends"), F.col("leader"))
        ).distinct()
        return self._verified(candidates)

    def has_crowd(self, size_threshold: int) -> bool:
        """Return whether any friend appears in more than `size_threshold` users' prefixes."""
        return (
            not count_by(self._prefixes, ["friend"])
            .filter(F.col("n") > size_threshold)
            .isEmpty()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        mutual_counts = with_mutual_count(
            candidates, self._graph, "low_id", "high_id", self._hub_size
        )
        similarity = F.col("mutual_count") / (F.col("both") - F.col("mutual_count"))
        scored = mutual_counts.select(
            "low_id", "high_id", similarity.alias("similarity")
        )
        return scored.filter(F.col("similarity") >= self._min_similarity)


def _ordered_pair_columns(a: Column, b: Column) -> list[Column]:
    """Build (low_id, high_id, both) from two (id, friends) structs; `both` is the sum of their degrees."""
    return [
        F.least(a["id"], b["id"]).alias("low_id"),
        F.greatest(a["id"], b["id"]).alias("high_id"),
        (a["friends"] + b["friends"]).alias("both"),
    ]


def _prefix_matches(
    prefixes: DataFrame, min_similarity: float, hub_size: int
) -> DataFrame:
    """Return candidate pairs (low_id, high_id, both) that have different labels and pass the prefix filter."""
    # Matches grow quadratically with a friend's degree, so salt the join key for hubs.
    num_salts = F.ceil(F.col("friend_size") / hub_size)
    at_hub = (F.col("friend_size") > hub_size).alias("at_hub")
    larger = prefixes.select(
        "friend",
        at_hub,
        "settled",
        F.pmod(F.xxhash64("id"), num_salts).alias("slice"),
        F.struct("friends", "id", "label", "as_larger.*").alias("b"),
    )
    # Rows with the most frequent label (`settled`) join only to rows with other labels.
    partner_flags = F.when(F.col("settled"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    smaller = prefixes.filter(F.col("friend_size") <= F.col("as_smaller.cut")).select(
        "friend",
        at_hub,
        F.explode(partner_flags).alias("settled"),
        F.struct("friends", "id", "label", "as_smaller.*").alias("a"),
    )
    join_keys = ["friend", "settled", "slice"]
    salted = smaller.filter("at_hub").join(
        larger.filter("at_hub").select(join_keys).distinct(), ["friend", "settled"]
    )
    smaller = (
        smaller.filter("NOT at_hub").withColumn("slice", F.lit(0)).unionByName(salted)
    )
    a, b = F.col("a"), F.col("b")
    # The join finds all mutual friends up to the lower cutoff; any others are in that user's suffix (`rest`).
    suffix_size = F.when(a["cut"] <= b["cut"], a["rest"]).otherwise(b["rest"])
    matches = (
        larger.join(smaller, join_keys)
        .filter(
            (a["label"] != b["label"])
            & (a < b)
            & (a["friends"] / b["friends"] >= min_similarity)
        )
        .select(
            a["id"],
            b["id"],
            (a["friends"] + b["friends"]).cast("int"),
            suffix_size.cast("int"),
        )
        .toDF("smaller", "larger", "both", "unmatched")
    )

    def prune_candidates(packed: pa.Table) -> pa.Table:
        rows = BlockData(packed).table("matches")
        pairs = rows.group_by(rows.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        *ids, degree_sums, suffix_sizes, counts = (
            pairs[name].to_numpy().astype(np.int64)
            for name in (*rows.column_names, "count_all")
        )
        candidates = pa.table(
            {
                "low_id": np.minimum(*ids),
                "high_id": np.maximum(*ids),
                "both": degree_sums,
            }
        )
        return candidates.filter(
            2 * (counts + suffix_sizes) / degree_sums
            >= _min_overlap_ratio(min_similarity)
        )

    num_partitions = estimate_num_partitions(
        prefixes.sparkSession,
        _match_count_upper_bound(prefixes, hub_size),
        MATCHES_PER_TASK,
    )
    by_larger = group_by_block(
        num_partitions,
        pack(matches, "matches", block_id_column("larger", num_partitions)),
    )
    return by_larger.applyInArrow(
        prune_candidates, "low_id bigint, high_id bigint, both bigint"
    )


def _match_count_upper_bound(prefixes: DataFrame, hub_size: int) -> int:
    """Return an upper bound on the number of prefix matches.

    A hub appears in only some of its friends' prefixes, so its rows are counted instead of using its degree.
    """
    degree = F.col("friend_size")
    unsettled_count = F.count_if(~F.col("settled"))
    non_hub_bound = (
        prefixes.filter(degree <= hub_size).agg(F.sum(degree / 2)).first()[0] or 0
    )
    probe_count = F.least(
        unsettled_count, F.count_if(degree <= F.col("as_smaller.cut"))
    )
    hub_bounds = (
        prefixes.filter(degree > hub_size)
        .groupBy("friend")
        .agg((probe_count * F.count("*")).alias("matches"))
    )
    return int(non_hub_bound + (hub_bounds.agg(F.sum("matches")).first()[0] or 0))


def _min_overlap_ratio(min_similarity: float) -> float:
    """Convert a Jaccard threshold to a Dice threshold (overlap / mean degree), less a rounding tolerance."""
    return 2 * min_similarity / (1 + min_similarity) * (1 - 1e-12)


def _prefixes(graph: FriendGraph, min_similarity: float, hub_size: int) -> DataFrame:
    """Return each user's prefix as arrays `friend` and `friend_size`, with bounds `as_larger` and `as_smaller`.

    A prefix holds the friends of degree at most `cut`; the remaining `rest` friends are too few to reach
    the threshold. The lower-degree user of a pair needs only a shorter prefix, which is used where it
    excludes a hub. Prefixes longer than `HUB_SIZE` are split across rows.
    """
    array_fields = "friend array<bigint>, friend_size array<int>"
    bound_type = "struct<cut: bigint, rest: bigint>"
    schema = f"id bigint, friends bigint, {array_fields}, as_larger {bound_type}, as_smaller {bound_type}"
    build_prefixes = partial(
        _build_prefixes, min_similarity=min_similarity, hub_size=hub_size
    )
    return graph.circles.rows(
        build_prefixes, schema, graph.circles.tables("members", "member_friends")
    )


def _build_prefixes(
    part: AdjacencyPartition, min_similarity: float, hub_size: int
) -> dict:
    owners, degrees = part.owners, part.member_friends
    order = np.argsort(owners * (degrees.max() + 1) + degrees)
    order = order[(part.members != part.ids[owners])[order]]
    owners, degrees, friends = owners[order], degrees[order], part.members[order]
    # A prefix cannot end within a run of friends of equal degree.
    run_ends = np.flatnonzero(
        np.append((owners[1:] != owners[:-1]) | (degrees[1:] != degrees[:-1]), True)
    )
    list_ends = part.friends.cumsum() - 1
    suffix_ratios = (list_ends[owners[run_ends]] - run_ends) / part.friends[
        owners[run_ends]
    ]
    valid_ends = [
        run_ends[suffix_ratios < threshold]
        for threshold in (min_similarity, _min_overlap_ratio(min_similarity))
    ]
    long_ends, short_ends = (
        ends[np.diff(owners[ends], prepend=-1) > 0] for ends in valid_ends
    )

    prefix_idx = np.flatnonzero(np.arange(len(owners)) <= long_ends[owners])
    starts = np.flatnonzero(
        (prefix_idx - (list_ends + 1 - part.friends)[owners[prefix_idx]]) % HUB_SIZE
        == 0
    )
    row_owners = owners[prefix_idx[starts]]
    offsets = pa.array(np.append(starts, len(prefix_idx)), pa.int32())
    as_larger, as_smaller = (
        pa.StructArray.from_arrays(
            [degrees[ends][row_owners], (list_ends - ends)[row_owners]], ["cut", "rest"]
        )
        for ends in (
            long_ends,
            np.where(degrees[long_ends] <= hub_size, long_ends, short_ends),
        )
    )
    return {
        "id": part.ids[row_owners],
        "friends": part.friends[row_owners],
        "friend": pa.ListArray.from_arrays(offsets, friends[prefix_idx]),
        "friend_size": pa.ListArray.from_arrays(
            offsets, degrees[prefix_idx].astype(np.int32)
        ),
        "as_larger": as_larger,
        "as_smaller": as_smaller,
    }


def _links_with_degrees(graph: FriendGraph) -> DataFrame:
    """Return (id, friends, friend, friend_size): each edge in both directions, with both endpoint degrees."""
    names = ("id", "friends", "friend", "friend_size")
    directions = (
        ("low_id", "friends_a", "high_id", "friends_b"),
        ("high_id", "friends_b", "low_id", "friends_a"),
    )
    rows = [
        F.struct(*[F.col(old).alias(new) for old, new in zip(columns, names)])
        for columns in directions
    ]
    return graph.with_degrees(graph.pairs).select(F.inline(F.array(*rows)))

"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

1. Deduplicate documents with identical shingle sets, keeping the smallest id to represent each class.
2. Order shingles by ascending frequency. Two similar sets must then share a shingle in their
   prefixes, so a set whose prefix contains only shingles unique to it can be pruned.
3. Group sets by size and prefix, and index only the groups.
4. Assign groups that share a prefix shingle to a *block* (the `circle` column), keyed by one of those
   groups. Near-duplicates share many shingles but few blocks, so each set is replicated to only a few
   tasks and candidate pairs are never shuffled.
5. In each task, filter the block's group pairs, then expand and verify their members. Large blocks
   are split into partitions, and each task processes a *tile* of at most two partitions.

For connected components, every partition of a large block is first compared with one pivot partition.
This connects a cluster of near-duplicates in linear time, after which only the sets outside the block's
largest component are compared with the rest. The cost is quadratic only for candidates that pass the
filters but remain unconnected, and even then the work is distributed over tasks of bounded size.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kithlens.functions.draws import random_int
from kithlens.graph.components import component_labels
from kithlens.graph.network import FriendGraph
from kithlens.llm.corpus import filter_by_ids, dedupe_by_key
from kithlens.llm.shingles import shingle_set, verified_links
from kithlens.operators.aggregates import count_by
from kithlens.storage.scratch import materialize

# Approximate number of shingles in each partition of a block.
SHINGLES_PER_PARTITION = 2**19

# Per-set overhead, in shingles, used when sizing partitions. It also bounds the number of small sets in each.
_SET_WEIGHT = 256

# Edges point to the smallest id in their tile, so merging by id resolves most components immediately.
_STEPS_BY_ID = 4

_LINKS_SCHEMA = "low_id bigint, high_id bigint"


class JaccardJoin:
    """Match documents whose sets of `width`-word shingles have a Jaccard similarity of at least `percent`.

    The threshold is inclusive. Null or empty text has an empty set and matches nothing; long text is
    never truncated. Rows with a null doc_id are dropped, and duplicate ids keep only the row with the
    smallest text. Empty input produces empty results. Other columns are ignored, and
    `keep_one_per_component` returns them unchanged.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        percent: int = 80,
        partition_shingles: int = SHINGLES_PER_PARTITION,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width must be at least 1, and percent above 0 and at most 100"
            )
        self._documents = dedupe_by_key(documents, "doc_id", "text")
        self._texts = self._documents.select(
            F.col("doc_id").cast("bigint").alias("id"), "text"
        )
        self._width = width
        self._percent = percent
        self._part_shingles = partition_shingles

    @cached_property
    def members(self) -> DataFrame:
        """(doc_id, n_shingles, class_id), where class_id is the smallest id with the same non-empty shingle set."""
        with_class = self._digests.join(
            self._classes.select("digest", F.col("id").alias("class_id")),
            "digest",
            "left",
        )
        class_id = F.coalesce("class_id", "id").alias("class_id")
        return with_class.select(
            F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), class_id
        )

    def pairs(self) -> DataFrame:
        """Return (low_id, high_id) for each pair of similar classes. Combine with `members` for the full join."""
        percent = self._percent

        def find_pairs(tile: pa.Table) -> pa.Table:
            ids = tile["label"].to_numpy()
            matches = [
                np.broadcast_arrays(ids[row], ids[rows])
                for row, rows in verified_links(tile, percent, ids)
            ]
            return _link_table(np.hstack([np.zeros((2, 0), np.int64), *matches]))

        return (
            self._tiles(self._seats).applyInArrow(find_pairs, _LINKS_SCHEMA).distinct()
        )

    def components(self) -> DataFrame:
        """Return (doc_id, n_shingles, component_id, class_id), labelling each component with its smallest id."""
        labels = self._connect(self._tiles(self._seats, one_pivot=True))
        if not (unresolved := self._unsettled_seats(labels)).isEmpty():
            merges = self._connect(self._tiles(unresolved))
            remapped = labels.join(merges.toDF("label", "merged"), "label", "left")
            all_labels = remapped.select(
                "id", F.coalesce("merged", "label").alias("label")
            ).union(merges)
            labels = materialize(
                all_labels.groupBy("id").agg(F.min("label").alias("label"))
            )
        labelled = self.members.join(
            labels.toDF("class_id", "label"), "class_id", "left"
        )
        component_id = F.coalesce("label", "class_id").alias("component_id")
        return labelled.select("doc_id", "n_shingles", component_id, "class_id")

    def keep_one_per_component(self) -> DataFrame:
        """Deduplicate the documents, keeping the row with the smallest id in each connected component."""
        duplicate_ids = (
            self.components()
            .filter(F.col("doc_id") != F.col("component_id"))
            .select("doc_id")
        )
        return filter_by_ids(self._documents, materialize(duplicate_ids), "left_anti")

    @cached_property
    def _digests(self) -> DataFrame:
        """(id, digest, size) for each document."""
        return materialize(self._sets(self._texts, percent_listed=0).drop("shingles"))

    @cached_property
    def _classes(self) -> DataFrame:
        """(digest, size, id) for each distinct non-empty shingle set."""
        non_empty = self._digests.filter(F.col("size") > 0)
        return materialize(
            non_empty.groupBy("digest", "size").agg(F.min("id").alias("id"))
        )

    @cached_property
    def _contenders(self) -> DataFrame:
        """(id, size, shingles) for the candidate classes that may have a match.

        A set is pruned if it has enough shingles unique to it to fill its prefix. Checking a slice of the
        hash range twice as large as the prefix prunes most sets at a fraction of the shuffle cost. This is
        only an optimisation: sets that are not pruned continue with all their shingles.
        """
        owner = F.xxhash64("digest").alias("owner")
        sampled_sets = self._sets(self._texts, percent_listed=2 * (100 - self._percent))
        postings = sampled_sets.select(
            owner, F.explode_outer("shingles").alias("shingle")
        )
        owners = postings.groupBy("shingle").agg(
            F.min("owner").alias("owner"), F.max("owner").alias("last")
        )
        unique_counts = (
            owners.filter(F.col("owner") == F.col("last"))
            .groupBy("owner")
            .agg(F.count("shingle").alias("own"))
        )
        class_stats = self._classes.select("id", "size", owner).join(
            unique_counts, "owner", "left"
        )
        ids = materialize(
            class_stats.filter(
                F.coalesce("own", F.lit(0)) < self._prefix_length()
            ).select("id")
        )
        return materialize(
            self._sets(filter_by_ids(self._texts, ids, "left_semi")).drop("digest")
        )

    @cached_property
    def _prefixes(self) -> DataFrame:
        """(id, size, own, prefix, group): `own` counts the shingles unique to a candidate, which `prefix` omits."""
        postings = self._contenders.select(
            "id", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = materialize(
            count_by(postings, ["shingle"]).filter(F.col("n") > 1)
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("n", "shingle")))["shingle"]
        ranked = (
            postings.join(shared_shingles, "shingle")
            .groupBy("id", "size")
            .agg(rarest_first.alias("shared"))
        )
        remaining_length = (self._prefix_length() - F.col("own")).cast("int")
        prefixes = (
            ranked.withColumn("own", F.col("size") - F.size("shared"))
            .filter(remaining_length > 0)
            .select(
                "id",
                "size",
                "own",
                F.slice("shared", 1, remaining_length).alias("prefix"),
            )
        )
        # A hash collision only makes two groups share blocks; tasks group by the prefix itself.
        return materialize(prefixes.withColumn("group", F.xxhash64("size", "prefix")))

    @cached_property
    def _seats(self) -> DataFrame:
        """Block assignments (circle, id, size, label, settled). Any two similar classes share at least one block."""
        groups = count_by(self._prefixes, ["group", "size", "own", "prefix"])
        # Positional filter: the suffix starting at the first shared shingle bounds the size of a matching set.
        suffix_length = F.col("size") - F.col("own") - F.col("place")
        max_match_size = F.floor(
            suffix_length * (100 + self._percent) / self._percent
        ) - F.col("size")
        # Prefer the groups with the longest prefixes, so that shingles map to the same few block keys.
        priority = F.shiftleft(F.size("prefix").cast("bigint"), 32) + F.pmod(
            "group", F.lit(2**32)
        )
        postings = groups.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        ).select(
            "shingle",
            "group",
            "size",
            "n",
            max_match_size.alias("reach"),
            priority.alias("standing"),
        )
        # For the smaller set of a similar pair, the maximum match size is always at least its own size.
        is_anchor = F.col("reach") >= F.col("size")
        shingle_stats = postings.groupBy("shingle").agg(
            F.sum("n").alias("sets"),
            F.max_by("group", F.when(is_anchor, F.col("standing"))).alias("circle"),
            F.min(F.when(is_anchor, F.col("size"))).alias("smallest"),
            F.max(F.when(is_anchor, F.col("reach"))).alias("farthest"),
        )
        blocks = (
            postings.join(
                materialize(
                    shingle_stats.filter(
                        (F.col("sets") > 1) & F.col("circle").isNotNull()
                    )
                ),
                "shingle",
            )
            .filter(
                (F.col("reach") >= F.col("smallest"))
                & (F.col("size") <= F.col("farthest"))
            )
            .select("circle", "group")
            .distinct()
        )
        assignments = materialize(
            blocks.join(self._prefixes, "group").select("circle", "id", "size")
        )
        return assignments.withColumns({"label": F.col("id"), "settled": F.lit(False)})

    def _tiles(self, assignments: DataFrame, one_pivot: bool = False) -> GroupedData:
        """Group each block's sets into tiles that pair every pivot partition with every other partition.

        Rows marked `settled` get separate partitions. The rest are all pivots, or only the first with `one_pivot`.
        """
        settled = F.col("settled")
        part = F.col("part")
        other = F.col("other")
        open_parts = F.col("open_parts")
        partition_counts = assignments.groupBy("circle").agg(
            self._parts_for(~settled).alias("open_parts"),
            self._parts_for(settled).alias("settled_parts"),
        )
        n_parts = open_parts + F.col("settled_parts")
        n_pivots = F.lit(1) if one_pivot else open_parts
        settled_part = F.when(
            settled, open_parts + random_int(F.col("settled_parts"), 0, "part", "id")
        )
        return (
            assignments.join(materialize(partition_counts), "circle")
            .join(self._prefixes.select("id", "own", "prefix"), "id")
            .join(self._contenders.select("id", "shingles"), "id")
            .withColumn(
                "part", settled_part.otherwise(random_int(open_parts, 0, "part", "id"))
            )
            .withColumn(
                "other",
                F.explode(
                    F.sequence(
                        F.lit(0),
                        F.when(part < n_pivots, n_parts).otherwise(n_pivots) - 1,
                    )
                ),
            )
            .filter((part != other) | (n_parts == 1))
            .withColumns(
                {"first": F.least(part, other), "second": F.greatest(part, other)}
            )
            .select(
                "circle",
                "first",
                "second",
                "label",
                "size",
                "own",
                "prefix",
                "shingles",
            )
            .groupBy("circle", "first", "second")
        )

    def _connect(self, tiles: GroupedData) -> DataFrame:
        """Return (id, label), mapping each label with an edge in `tiles` to the smallest label in its component."""
        percent = self._percent

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            initial_labels = tile["label"].to_numpy()
            labels = initial_labels.copy()
            for row, rows in verified_links(tile, percent, labels):
                merged = np.append(labels[rows], labels[row])
                labels[np.isin(labels, merged)] = merged.min()
            return _link_table(
                np.stack([labels, initial_labels])[:, labels != initial_labels]
            )

        graph = FriendGraph(tiles.applyInArrow(find_spanning_edges, _LINKS_SCHEMA))
        return component_labels(graph, steps_by_id=_STEPS_BY_ID).select("id", "label")

    def _unsettled_seats(self, labels: DataFrame) -> DataFrame:
        """Return labelled assignments for blocks that may still have unchecked pairs across components."""
        large_blocks = (
            self._seats.groupBy("circle")
            .agg(self._parts_for(F.lit(True)).alias("parts"))
            .filter(F.col("parts") > 2)
        )
        large_blocks = materialize(large_blocks.select("circle"))
        if large_blocks.isEmpty():
            return self._seats.limit(0)
        assignments = (
            self._seats.drop("label", "settled")
            .join(large_blocks, "circle")
            .join(labels, "id", "left")
        )
        assignments = materialize(
            assignments.withColumn("label", F.coalesce("label", "id"))
        )
        blocks = count_by(assignments, ["circle", "label"]).groupBy("circle")
        unresolved = blocks.agg(
            F.max_by("label", "n").alias("largest"), F.count("*").alias("n")
        ).filter(F.col("n") > 1)
        settled = (F.col("label") == F.col("largest")).alias("settled")
        return materialize(
            assignments.join(materialize(unresolved), "circle").select(
                *assignments.columns, settled
            )
        )

    def _sets(self, texts: DataFrame, percent_listed: int = 100) -> DataFrame:
        return texts.select(
            "id", shingle_set("text", self._width, percent_listed).alias("set")
        ).select("id", "set.*")

    def _prefix_length(self) -> Column:
        """Return the maximum number of a set's shingles that a matching set can lack, plus one."""
        return F.expr(f"size * {100 - self._percent} div 100") + 1

    def _parts_for(self, condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("size") + _SET_WEIGHT).otherwise(0))
            / self._part_shingles
        )


def _link_table(ends: np.ndarray) -> pa.Table:
    return pa.table({"low_id": ends.min(axis=0), "high_id": ends.max(axis=0)})

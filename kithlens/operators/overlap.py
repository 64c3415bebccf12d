"""Exact overlap counts between tagged items, such as pages and their visitors, or people and their friends.

Inputs are materialized tables of distinct, non-null (item, tag) rows. Counting shared tags with a
self-join is quadratic in the size of each tag, which is infeasible for a *hub* such as a crawler or
a celebrity. Hubs are therefore excluded from pair generation. Each item instead carries a bitmask
with one bit per hub, and its top matches come from two sources:

* Candidates that share a non-hub tag with it. Their common hubs are added to the count from the masks.
* Candidates that share only hubs. These rank identically for all items with the same mask, so they
  are ranked once per mask, and only the top entries are joined back to the items.

Both produce *candidate lists* (item, tags, others, marks), which are aggregated and ranked in the
item's task to avoid shuffling one row per pair. Each list entry represents `tags` non-hub tags. Its
*mark* holds the common hub count in the high bits and one match flag per trait in the low bits. Lists
are shuffled in packed form, keyed by the item's block. A *hot* item, whose lists may not fit in one
task, is first ranked against each of several `slices` of its candidates, and only the top candidates
of each slice enter the final ranking.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.functions.draws import hash_ids
from kithlens.operators.aggregates import count_by
from kithlens.operators.joins import left_join_default, union_all
from kithlens.operators.ordering import with_row_number, top_k_per_group
from kithlens.operators.packed import (
    PACKED_SCHEMA,
    BlockData,
    delta_encode,
    block_id_column,
    compute_block_ids,
    pack_arrays,
    group_by_block,
    group_indices_by_block,
    delta_decode,
    downcast_integers,
    pack,
    build_packed_rows,
    unbundle,
)
from kithlens.session import shuffle_partitions, small_tasks, estimate_num_partitions
from kithlens.storage.scratch import ScratchParts, ScratchTable, materialize

# Tags with more items than this are hubs. This is also the target maximum length of a candidate list.
HUB_SIZE = 1000

# A mask's shortlist starts at this multiple of k candidates and grows by the same factor when more are needed.
SHORTLIST_FACTOR = 4

# Target candidate pairs per task. The task count is capped at `MAX_TASK_FACTOR` times the shuffle partitions.
MEETINGS_PER_TASK = 500_000
MAX_TASK_FACTOR = 16

# Lists are ranked in batches of `MEETINGS_PER_TASK` entries, and each task processes this many batches.
BATCHES_PER_TASK = 16

# List-building tasks stream their output, so each handles this many times the entries of a ranking task.
BUILDER_FACTOR = 6

# Masks of up to this many 64-bit words are compared with unrolled expressions, and longer ones in a loop.
MAX_UNROLLED_WORDS = 16

_CANDIDATE_LIST_COLUMNS = ["item", "tags", "others", "marks"]
_RANKED_SCHEMA = "item bigint, place int, other bigint, shared bigint, mark int"
_DTYPES = {"tinyint": np.int8, "int": np.int32, "bigint": np.int64}


def top_overlaps(
    tagged: DataFrame,
    k: int,
    min_shared: int,
    excluded: DataFrame | None = None,
    hub_size: int = HUB_SIZE,
) -> DataFrame:
    """Return the `k` items that share the most tags with each item, as (item, place, other, shared).

    Matches share at least `min_shared` tags, and ties are broken by the smaller id. `excluded` holds the
    (item, other) pairs to omit, each in both directions. `hub_size` affects only the execution plan.
    """
    return top_overlaps_by_attributes(
        tagged, None, k, min_shared, excluded, hub_size
    ).drop("alike")


def top_overlaps_by_attributes(
    tagged: DataFrame,
    traits: DataFrame | None,
    k: int,
    min_shared: int,
    excluded: DataFrame | None = None,
    hub_size: int = HUB_SIZE,
) -> DataFrame:
    """Return `top_overlaps` plus, for each combination of traits, the top `k` items that match on those traits.

    `traits` has a unique `item` column followed by a few attribute columns, in which nulls never match. Each
    pair appears once. `place` is its overall rank, and `alike` is a bitmask of equal traits, first trait lowest.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    spark = tagged.sparkSession
    trait_cols = [] if traits is None else traits.columns[1:]
    excluded = None if excluded is None else excluded.toDF("item", "other")
    sizes_table = ScratchTable(spark)
    size = F.col("size")
    is_hub = size > hub_size
    with small_tasks(tagged):
        sizes = count_by(tagged, ["tag"], "size")
        sizes = sizes_table.store(
            sizes, hubs=F.count_if(is_hub), meetings=F.sum(F.when(~is_hub, size * size))
        )
        hubs = materialize(sizes.filter(is_hub))
        num_words = sizes_table.metrics["hubs"] // 64 + 1
        masks = materialize(_build_hub_masks(tagged, hubs, num_words))

        mask_defaults = {"mask": F.array_repeat(F.lit(0).cast("bigint"), num_words)}
        items = left_join_default(
            count_by(tagged, ["item"]), masks, "item", mask_defaults
        )
        items = items if traits is None else items.join(traits, "item", "left")
        entries_per_task = BATCHES_PER_TASK * MEETINGS_PER_TASK
        items_table = ScratchTable(spark)
        items = items_table.store(
            items.withColumn(
                "slices",
                F.greatest(F.ceil(F.col("n") / entries_per_task * hub_size), F.lit(1)),
            ),
            rows=F.sum("n"),
            crowded=F.sum(F.when(F.col("slices") > 1, F.col("slices"))),
            narrow=F.bool_and(F.col("item").between(-(2**31), 2**31 - 1)),
        )
        # Ids and marks account for nearly all shuffled data, so use the narrowest types that fit them.
        id_type = "int" if items_table.metrics["narrow"] else "bigint"
        mark_type = (
            "tinyint"
            if sizes_table.metrics["hubs"] < 2**7 >> len(trait_cols)
            else "int"
        )
        num_rows = items_table.metrics["rows"] or 0
        num_pairs = (sizes_table.metrics["meetings"] or 0) + num_rows
        num_values = num_rows * (3 + num_words + len(trait_cols))
        builders = max(
            estimate_num_partitions(
                spark, num_pairs, BUILDER_FACTOR * entries_per_task
            ),
            math.ceil(num_values / entries_per_task),
        )
        non_hub_rows = tagged.join(hubs, "tag", "left_anti").join(
            items.drop("n"), "item"
        )
        pack_candidate_lists = _count_shared(
            non_hub_rows, trait_cols, id_type, mark_type, builders
        )

    def rank_packed_block(packed: pa.Table) -> pa.Table:
        return _rank_block(BlockData(packed), len(trait_cols), k, min_shared)

    extra_candidates = []
    if items_table.metrics["crowded"]:
        num_partitions = min(
            items_table.metrics["crowded"],
            estimate_num_partitions(spark, num_pairs, entries_per_task),
        )
        packed_tables = [pack_candidate_lists(True, num_partitions)]
        if excluded is not None:
            hot_exclusions = excluded.join(
                materialize(items.filter("slices > 1").select("item", "slices")), "item"
            )
            block_id = (
                block_id_column("item", num_partitions)
                + block_id_column("other", F.col("slices"))
            ) % num_partitions
            packed_tables.append(pack(hot_exclusions, "excluded", block_id))
        top_per_slice = group_by_block(num_partitions, *packed_tables).applyInArrow(
            rank_packed_block, _RANKED_SCHEMA
        )
        entry_exprs = (
            f"shared - shiftright(mark, {len(trait_cols)})",
            f"array({id_type}(other))",
            f"array({mark_type}(mark))",
        )
        extra_candidates.append(
            top_per_slice.selectExpr("item", *entry_exprs).toDF(
                *_CANDIDATE_LIST_COLUMNS
            )
        )
    if sizes_table.metrics["hubs"] >= min_shared:
        has_enough_hubs = (
            _sum_over_words(
                num_words, lambda word_idx: F.bit_count(F.col("mask")[word_idx])
            )
            >= min_shared
        )
        mask_pairs = materialize(
            _find_overlapping_masks(
                masks.filter(has_enough_hubs), num_words, min_shared, hub_size
            )
        )
        item_masks = materialize(
            items.filter(has_enough_hubs).select(
                "item",
                "mask",
                F.explode(_hash_attribute_groups(trait_cols)).alias("group"),
            )
        )
        extra_candidates.append(
            _get_hub_candidates(
                item_masks, mask_pairs, len(trait_cols), id_type, mark_type, k, excluded
            )
        )
        num_pairs += item_masks.count() * SHORTLIST_FACTOR * k

    num_partitions = estimate_num_partitions(spark, num_pairs, entries_per_task)
    packed_tables = [
        pack_candidate_lists(False, num_partitions),
        *[
            pack(lists, "offers", block_id_column("item", num_partitions))
            for lists in extra_candidates
        ],
    ]
    if excluded is not None:
        packed_tables.append(
            pack(excluded, "excluded", block_id_column("item", num_partitions))
        )
    ranked = group_by_block(num_partitions, *packed_tables).applyInArrow(
        rank_packed_block, _RANKED_SCHEMA
    )
    return ranked.withColumn("alike", F.col("mark") % 2 ** len(trait_cols)).drop("mark")


def _build_hub_masks(tagged: DataFrame, hubs: DataFrame, num_words: int) -> DataFrame:
    """Return (item, mask) for items with at least one hub. The largest hub maps to the lowest bit."""
    hub_bits = with_row_number(hubs, [F.desc("size"), "tag"], "bit").selectExpr(
        "tag", "int(bit div 64) AS word", "shiftleft(1L, int(bit % 64)) AS bits"
    )
    item_words = (
        tagged.join(materialize(hub_bits), "tag")
        .groupBy("item", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    word_maps = item_words.groupBy("item").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
    )
    mask = F.transform(
        F.sequence(F.lit(0), F.lit(num_words - 1)),
        lambda word_idx: F.coalesce(F.col("words")[word_idx], F.lit(0)),
    )
    return word_maps.select("item", mask.alias("mask"))


def _estimate_num_partitions(sizes: DataFrame) -> int:
    """Estimate the partition count from the number of pairs. Spark would use the much smaller size of the lists."""
    num_pairs = sizes.agg(F.sum(F.col("size") ** 2)).first()[0] or 1
    return min(
        math.ceil(num_pairs / MEETINGS_PER_TASK),
        MAX_TASK_FACTOR * shuffle_partitions(sizes.sparkSession),
    )


def _count_shared(
    tagged: DataFrame,
    traits: Sequence[str],
    id_type: str,
    mark_type: str,
    builders: int,
) -> Callable[[bool, int], DataFrame]:
    """Return a function that packs the candidates of each (item, tag) into blocks, for hot or non-hot items."""
    packed_tags = materialize(
        pack(
            tagged.withColumn("item", F.col("item").cast(id_type)),
            "tags",
            block_id_column("tag", builders),
        )
    )
    batch_size = BATCHES_PER_TASK * MEETINGS_PER_TASK // 4

    def pack_candidate_lists(for_hot_items: bool, num_blocks: int) -> DataFrame:
        def build_lists(packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tag_batch = _TagBatch(BlockData(*packed).table("tags"), traits, mark_type)
            for block_id, lists in (
                tag_batch.sliced_lists(num_blocks, batch_size)
                if for_hot_items
                else tag_batch.lists(num_blocks)
            ):
                yield from build_packed_rows(
                    [(block_id, "lists", 0, lists)]
                ).to_batches()

        return group_by_block(builders, packed_tags).applyInArrow(
            build_lists, PACKED_SCHEMA
        )

    return pack_candidate_lists


class _TagBatch:
    """Builds candidate lists from a batch that contains every row of its tags."""

    def __init__(self, rows: pa.Table, traits: Sequence[str], mark_type: str):
        rows = rows.take(np.lexsort((rows["item"].to_numpy(), rows["tag"].to_numpy())))
        self._items = rows["item"].to_numpy()
        self._slices = rows["slices"].to_numpy()
        _, starts, sizes = np.unique(
            rows["tag"].to_numpy(), return_index=True, return_counts=True
        )
        self._starts = np.repeat(starts, sizes)
        self._sizes = np.repeat(sizes, sizes)
        self._words = (
            pc.list_flatten(rows["mask"])
            .to_numpy()
            .view(np.uint64)
            .reshape(len(rows), -1)
            .T
        )
        trait_codes = [
            pc.dictionary_encode(rows[trait].combine_chunks()).indices
            for trait in reversed(traits)
        ]
        self._traits = [
            [codes.fill_null(sentinel).to_numpy() for sentinel in (-1, -2)]
            for codes in trait_codes
        ]
        self._mark_type = _DTYPES[mark_type]

    def lists(self, num_blocks: int) -> Iterator[tuple[int, dict]]:
        """Yield (block id, encoded candidate lists) for non-hot items."""
        rows = np.flatnonzero(self._slices == 1)
        for block_id, indices in group_indices_by_block(
            compute_block_ids(self._items[rows], num_blocks)
        ):
            indices = rows[indices]
            yield block_id, _encode_candidate_lists(
                self._items[indices],
                np.ones(len(indices), np.uint8),
                self._sizes[indices],
                *self._entries(indices),
            )

    def sliced_lists(
        self, num_blocks: int, batch_size: int
    ) -> Iterator[tuple[int, dict]]:
        """Yield single-candidate lists for hot items, salting the block id with the candidate's slice."""
        rows = np.flatnonzero(self._slices > 1)
        for _, batch_indices in group_indices_by_block(
            self._sizes[rows].cumsum() // batch_size
        ):
            source_rows, (others, marks) = np.repeat(
                rows[batch_indices], self._sizes[rows[batch_indices]]
            ), self._entries(rows[batch_indices])
            order = np.lexsort((others, self._items[source_rows]))
            items = self._items[source_rows[order]]
            others = others[order]
            pair_starts = np.flatnonzero(
                np.append(True, (items[1:] != items[:-1]) | (others[1:] != others[:-1]))
            )
            tag_counts = np.diff(pair_starts, append=len(order))
            num_slices = self._slices[source_rows[order[pair_starts]]]
            items = items[pair_starts]
            others = others[pair_starts]
            marks = marks[order[pair_starts]]
            for block_id, indices in group_indices_by_block(
                (
                    compute_block_ids(items, num_blocks)
                    + compute_block_ids(others, num_slices)
                )
                % num_blocks
            ):
                yield block_id, _encode_candidate_lists(
                    items[indices],
                    tag_counts[indices],
                    np.ones(len(indices), np.uint8),
                    others[indices],
                    marks[indices],
                )

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened candidate ids and marks for the lists of `rows`."""
        lengths = self._sizes[rows]
        other_rows = np.arange(lengths.sum()) + np.repeat(
            self._starts[rows] - lengths.cumsum() + lengths, lengths
        )
        marks = np.zeros(len(other_rows), self._mark_type)
        for word in self._words:
            marks += np.bitwise_count(np.repeat(word[rows], lengths) & word[other_rows])
        for item_codes, other_codes in self._traits:
            marks = 2 * marks + (
                np.repeat(item_codes[rows], lengths) == other_codes[other_rows]
            )
        return self._items[other_rows], marks


def _encode_candidate_lists(
    items: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    others: np.ndarray,
    marks: np.ndarray,
) -> dict:
    """Encode candidate lists as packed arrays. Ids are in ascending order within each list."""
    return pack_arrays(
        items=items,
        tags=downcast_integers(tags),
        lengths=downcast_integers(lengths),
        marks=marks,
        **delta_encode(others),
    )


def _decode_candidate_lists(encoded: pa.Table) -> pa.Table:
    """Decode packed arrays into a table of candidate lists."""
    arrays = unbundle(encoded)
    offsets = pa.array(
        np.append(0, arrays["lengths"].cumsum(dtype=np.int64)), pa.int32()
    )
    list_columns = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (delta_decode(arrays), arrays["marks"])
    ]
    return pa.table(
        [
            arrays["items"].astype(np.int64),
            arrays["tags"].astype(np.int64),
            *list_columns,
        ],
        _CANDIDATE_LIST_COLUMNS,
    )


def _rank_block(block: BlockData, traits: int, k: int, min_shared: int) -> pa.Table:
    """Return the top matches for a block's items from its `lists` and `offers` tables, omitting `excluded` pairs."""
    parts = [_decode_candidate_lists(part) for _, part in block.parts("lists")] + [
        part for _, part in block.parts("offers")
    ]
    if not parts:
        column_types = {
            "item": "int64",
            "place": "int32",
            "other": "int64",
            "shared": "int64",
            "mark": "int32",
        }
        return pa.schema(column_types).empty_table()
    lists = pa.concat_tables(parts, promote_options="permissive").combine_chunks()
    num_batches = math.ceil(len(pc.list_flatten(lists["marks"])) / MEETINGS_PER_TASK)
    excluded_items = block.column("excluded", "item")
    excluded_others = block.column("excluded", "other")
    list_batch_ids, pair_batch_ids = (
        (hash_ids(ids, 0) % num_batches).astype(np.int64)
        for ids in (lists["item"].to_numpy(), excluded_items)
    )
    return pa.concat_tables(
        _rank_candidates(
            lists.take(indices),
            excluded_items[pair_batch_ids == batch_id],
            excluded_others[pair_batch_ids == batch_id],
            traits,
            k,
            min_shared,
        )
        for batch_id, indices in group_indices_by_block(list_batch_ids)
    )


def _rank_candidates(
    lists: pa.Table,
    excluded_items: np.ndarray,
    excluded_others: np.ndarray,
    traits: int,
    k: int,
    min_shared: int,
) -> pa.Table:
    """Rank a batch of items given all their lists, omitting the pairs zip(`excluded_items`, `excluded_others`)."""
    items, item_indices = np.unique(
        np.append(lists["item"].to_numpy(), excluded_items).astype(np.int64),
        return_inverse=True,
    )
    candidate_ids, marks = (
        pc.list_flatten(lists[name]).to_numpy() for name in ("others", "marks")
    )
    lengths = pc.list_value_length(lists["marks"]).to_numpy()
    others = np.concatenate([candidate_ids, excluded_others, items])
    item_indices = [
        np.repeat(item_indices[: len(lists)], lengths),
        item_indices[len(lists) :],
        np.arange(len(items)),
    ]
    # Excluded pairs and self-pairs get a large negative count so they can never reach `min_shared`.
    item_indices = np.concatenate(item_indices)
    num_excluded = len(others) - len(candidate_ids)
    tag_counts = np.append(
        np.repeat(lists["tags"].to_numpy(), lengths), np.full(num_excluded, -(2**40))
    )

    fits_int32 = others.min() >= -(2**31) and others.max() < 2**31
    pair_keys = (item_indices << 32) + (
        others if fits_int32 else np.unique(others, return_inverse=True)[1]
    )
    order = np.argsort(pair_keys)
    pair_starts = np.flatnonzero(np.append(True, np.diff(pair_keys[order]) != 0))
    marks = np.bitwise_or.reduceat(np.pad(marks, (0, num_excluded))[order], pair_starts)
    shared_counts = np.add.reduceat(tag_counts[order], pair_starts) + (marks >> traits)

    eligible = np.flatnonzero(shared_counts >= min_shared)
    group_ids = item_indices[order[pair_starts[eligible]]]
    eligible = eligible[
        np.argsort(
            group_ids * shared_counts.max() - shared_counts[eligible], kind="stable"
        )
    ]
    matching_traits = marks[eligible] & (2**traits - 1)
    ranks = _row_numbers_per_group(group_ids)
    in_top_k = ranks <= k
    for trait_mask in range(1, 2**traits):
        match_indices = np.flatnonzero((matching_traits & trait_mask) == trait_mask)
        in_top_k[
            match_indices[_row_numbers_per_group(group_ids[match_indices]) <= k]
        ] = True
    return pa.table(
        {
            "item": items[group_ids[in_top_k]],
            "place": ranks[in_top_k].astype(np.int32),
            "other": others[order[pair_starts[eligible[in_top_k]]]],
            "shared": shared_counts[eligible[in_top_k]],
            "mark": marks[eligible[in_top_k]].astype(np.int32),
        }
    )


def _row_numbers_per_group(group_ids: np.ndarray) -> np.ndarray:
    """Return 1-based row numbers within each group. `group_ids` must be sorted."""
    counts = np.bincount(group_ids)
    return np.arange(1, len(group_ids) + 1) - np.repeat(
        counts.cumsum() - counts, counts
    )


def _get_hot_item_candidates(
    lists: DataFrame, traits: int, k: int, min_shared: int, excluded: DataFrame | None
) -> DataFrame:
    """Return only the top candidates for items whose lists do not fit in one task, using a distributed count."""
    exploded = lists.select(
        "item", F.inline(F.arrays_zip("others", "marks")).alias("other", "mark")
    )
    pairs = count_by(
        exploded.filter(F.col("item") != F.col("other")), exploded.columns, "tags"
    ).withColumns(
        {
            "shared": F.col("tags") + F.shiftright("mark", traits),
            "group": F.col("mark") % 2**traits,
        }
    )
    pairs = pairs.filter(F.col("shared") >= min_shared)
    allowed = (
        pairs
        if excluded is None
        else pairs.join(excluded.hint("merge"), ["item", "other"], "left_anti")
    )
    return (
        _select_top_pairs(allowed, "item", k)
        .select("item", "tags", F.array("other"), F.array("mark"))
        .toDF(*_CANDIDATE_LIST_COLUMNS)
    )


def _generate_candidate_pairs(
    tagged: DataFrame, sizes: DataFrame, tile_size: int, num_partitions: int
) -> DataFrame:
    """Return (task, tag, item, mask, other, other_mask) for items with a common tag, partitioned by `task`.

    Items are collected into lists of at most roughly `tile_size`. A larger tag is split into several
    lists, and each pair of lists forms a tile that can be processed by any task.
    """
    split_counts = sizes.filter(F.col("size") > tile_size).select(
        "tag", F.ceil(F.col("size") / tile_size).alias("parts")
    )
    lists = materialize(
        left_join_default(tagged, split_counts, "tag", {"parts": 1})
        .groupBy("tag", F.pmod(F.xxhash64("item"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("item", "mask")).alias("items"))
    )
    return (
        lists.join(lists.toDF("tag", "other_part", "others"), "tag")
        .withColumn(
            "task",
            F.pmod(F.xxhash64("tag", "part", "other_part"), F.lit(8 * num_partitions)),
        )
        .repartition(num_partitions, "task")
        .select("task", "tag", F.inline("items"), "others")
        .select(
            "task",
            "tag",
            "item",
            "mask",
            F.inline("others").alias("other", "other_mask"),
        )
    )


def _get_hub_candidates(
    item_masks: DataFrame,
    mask_pairs: DataFrame,
    traits: int,
    id_type: str,
    mark_type: str,
    k: int,
    excluded: DataFrame | None,
) -> DataFrame:
    """Return lists that include each item's top `k` non-excluded candidates per `group`, counting only hubs.

    The few items whose exclusions exhaust a shortlist are retried with a longer one, so an item's
    candidate count is bounded by a multiple of its own exclusions. A mark flags only its group's traits;
    a top candidate in any group is also in the shortlist for the full set of traits the pair shares.
    """
    other_masks = item_masks.withColumnsRenamed({"item": "other", "mask": "other_mask"})
    results = []
    pending = ScratchParts(item_masks.sparkSession)
    join_keys = ["mask", "group"]
    mark = F.col("shared") * 2**traits + F.pmod("group", F.lit(2**traits))
    entry = F.struct(
        F.col("other").cast(id_type).alias("other"), mark.cast(mark_type).alias("mark")
    )
    shortlist_size = SHORTLIST_FACTOR * k
    while True:
        top_per_mask = top_k_per_group(
            other_masks, ["other_mask", "group"], ["other"], shortlist_size
        ).drop("place")
        candidates = (
            item_masks.select(join_keys)
            .distinct()
            .join(mask_pairs, "mask")
            .join(top_per_mask, ["other_mask", "group"])
        )
        top_candidates = _select_top_pairs(
            candidates.drop("other_mask"), "mask", shortlist_size
        )
        shortlists = materialize(
            top_candidates.groupBy(join_keys).agg(F.collect_list(entry).alias("best"))
        )
        results.append(
            item_masks.join(shortlists, join_keys)
            .selectExpr("item", "0L", "best.other", "best.mark")
            .toDF(*_CANDIDATE_LIST_COLUMNS)
        )
        if excluded is None:
            return results[0]
        truncated = shortlists.filter(F.size("best") == shortlist_size).select(
            *join_keys, F.explode("best.other").alias("other")
        )
        truncated = materialize(truncated)
        exclusions = excluded.join(truncated, "other", "left_semi").join(
            item_masks.hint("merge"), "item"
        )
        exclusions = count_by(
            exclusions.join(truncated, [*join_keys, "other"], "left_semi"),
            item_masks.columns,
        )
        item_masks = pending.add(
            exclusions.filter(F.col("n") >= shortlist_size - k).drop("n"),
            items=F.count("*"),
        )
        if not pending.metrics["items"]:
            return union_all(results)
        shortlist_size *= SHORTLIST_FACTOR


def _find_overlapping_masks(
    masks: DataFrame, num_words: int, min_shared: int, tile_size: int
) -> DataFrame:
    """Return (mask, other_mask, shared) for the deduplicated masks with at least `min_shared` common hubs.

    Each pair is emitted only for its smallest common hub, which has the highest bit. That hub is never among
    the `min_shared` - 1 largest of either mask, so the largest hubs generate no pairs (prefix filtering).
    """

    def get_set_bit_positions(bits: Column, word_idx: Column) -> Column:
        positions = F.when(
            bits != 0, F.sequence(64 * word_idx, 64 * word_idx + 63)
        ).otherwise(F.array())
        return F.filter(positions, lambda position: F.getbit(bits, position % 64) == 1)

    def get_bits_at_or_above_tag(word_idx: Column) -> Column:
        offset = F.col("tag") - 64 * word_idx
        return F.when(
            offset < 64,
            F.call_function(
                "shiftleft", F.lit(-1).cast("bigint"), F.greatest(offset, F.lit(0))
            ),
        )

    mask_hubs = (
        masks.select(F.col("mask").alias("item"), "mask")
        .distinct()
        .select(
            "*",
            F.posexplode(F.flatten(F.transform("mask", get_set_bit_positions))).alias(
                "larger_hubs", "tag"
            ),
        )
        .filter(F.col("larger_hubs") >= min_shared - 1)
    )
    sizes = materialize(count_by(mask_hubs, ["tag"], "size"))
    pairs = _generate_candidate_pairs(
        mask_hubs, sizes, tile_size, _estimate_num_partitions(sizes)
    ).filter(_count_common_hubs(num_words, get_bits_at_or_above_tag) == 1)
    return pairs.select(
        "mask", "other_mask", _count_common_hubs(num_words).alias("shared")
    ).filter(F.col("shared") >= min_shared)


def _count_common_hubs(
    num_words: int, bit_filter: Callable[[Column], Column] | None = None
) -> Column:
    """Count the bits set in both `mask` and `other_mask`, optionally masking each word with `bit_filter`."""

    def count_in_word(word_idx: Column) -> Column:
        common = F.col("mask")[word_idx].bitwiseAND(F.col("other_mask")[word_idx])
        return F.bit_count(
            common.bitwiseAND(F.coalesce(bit_filter(word_idx), F.lit(0)))
            if bit_filter
            else common
        )

    return _sum_over_words(num_words, count_in_word)


def _sum_over_words(num_words: int, term_fn: Callable[[Column], Column]) -> Column:
    zero = F.lit(0).cast("bigint")
    if num_words <= MAX_UNROLLED_WORDS:
        return sum((term_fn(F.lit(word_idx)) for word_idx in range(num_words)), zero)
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(num_words - 1)),
        zero,
        lambda acc, word_idx: acc + term_fn(word_idx),
    )


def _hash_attribute_groups(traits: Sequence[str]) -> Column:
    """Hash an item's values for each combination of its non-null `traits`. The low bits identify the combination."""
    group_hashes = []
    for trait_mask in range(2 ** len(traits)):
        selected_traits = [
            trait for bit, trait in enumerate(traits) if trait_mask >> bit & 1
        ]
        all_non_null = F.array_min(
            F.array(F.lit(True), *map(F.isnotnull, selected_traits))
        )
        group_hashes.append(
            F.when(
                all_non_null,
                F.shiftleft(
                    F.xxhash64(F.lit(trait_mask), *selected_traits), len(traits)
                )
                + trait_mask,
            )
        )
    return F.array_compact(F.array(*group_hashes))


def _select_top_pairs(pairs: DataFrame, key: str, k: int) -> DataFrame:
    return top_k_per_group(pairs, [key, "group"], [F.desc("shared"), "other"], k)

"""Pack document pieces into training sequences using first-fit decreasing bin packing.

Pieces are randomly partitioned into groups of bounded size, and each group is packed independently.
A random group has the same length distribution as the corpus, so the result is almost as tight as
packing the whole corpus at once, regardless of input order or skew.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.functions.draws import random_int
from kithlens.llm.corpus import salt_skewed_keys
from kithlens.storage.scratch import ScratchTable

PIECES_PER_GROUP = 4096


class TournamentTree:
    """Array-backed binary tree with values at the leaves and the subtree maximum at each internal node."""

    def __init__(self, n_leaves: int, value: int):
        self._first_leaf = 1 << max(n_leaves - 1, 0).bit_length()
        self._nodes = [value] * (2 * self._first_leaf)

    def __getitem__(self, leaf: int) -> int:
        return self._nodes[self._first_leaf + leaf]

    def __setitem__(self, leaf: int, value: int) -> None:
        nodes, node = self._nodes, self._first_leaf + leaf
        while node and nodes[node] != value:
            nodes[node] = value
            value = max(value, nodes[node ^ 1])
            node //= 2

    def first_at_least(self, value: int) -> int:
        """Return the index of the leftmost leaf that is at least `value`. Such a leaf must exist."""
        nodes, node = self._nodes, 1
        while node < self._first_leaf:
            node = 2 * node + (nodes[2 * node] < value)
        return node - self._first_leaf


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place each item, in order, in the first bin with enough space, and return the bin indices and offsets."""
    free_space = TournamentTree(len(lengths), capacity)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        bin_index = free_space.first_at_least(length)
        bins[i], offsets[i] = bin_index, capacity - free_space[bin_index]
        free_space[bin_index] -= length
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_pieces: int = PIECES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces` (doc_id, start, length, ...), e.g. the output of `token_pieces`.

    Each sequence holds at most `capacity` tokens, contiguous from offset 0. Sequence ids are unique but
    not consecutive. Ties on length are broken by doc_id (nulls last) and start, so the result depends
    only on the rows and the seed. Duplicate rows are all packed; only rows with a heavily skewed id,
    including null, are salted across groups by input order. Pieces with a null or zero length are
    dropped, and empty input returns no rows. Other columns pass through the shuffle, except that
    an existing `sequence_id` or `offset` is overwritten.
    """
    table = ScratchTable(pieces.sparkSession)
    non_empty = pieces.drop("sequence_id", "offset").filter(F.col("length") > 0)
    pieces = table.store(non_empty, pieces=F.count("*"), longest=F.max("length"))
    if (table.metrics["longest"] or 0) > capacity:
        raise ValueError(
            f"a piece of {table.metrics['longest']} tokens does not fit a sequence of {capacity}"
        )
    n_groups = max(1, math.ceil(table.metrics["pieces"] / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(group["piece"])
        rows = rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = first_fit(rows["length"].to_pylist(), capacity)
        sequence_ids = bins * n_groups + group["group"][0].as_py()
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    group_id = random_int(
        n_groups, seed, "packing", "row.doc_id", "row.start", "row.length", "salt"
    )
    assigned = salt_skewed_keys(pieces, ["doc_id", "start"]).select(
        group_id.alias("group"), F.col("row").alias("piece")
    )
    return assigned.groupBy("group").applyInArrow(
        pack_group, f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint"
    )

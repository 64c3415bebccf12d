"""Word vectors learned by random indexing, and document embeddings pooled from them.

Every token has a fixed, sparse random index vector with entries of 1 and -1. Its word vector is the
sum of its neighbours' index vectors over the whole corpus, so tokens used in similar contexts get
similar vectors. This takes one pass and no vocabulary: tokens are hashed to a fixed number of
slots, which limits the table that is collected and sent to the tasks to `slots` x `dimensions`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.llm.words import Words, as_lists, make_text_udf, text_slices

_INDEX_ENTRIES = 2

# Number of token vectors to look up at a time when pooling a text.
_TOKENS_PER_RUN = 4096


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per hash slot, or zeros for slots that no corpus token hashed to."""

    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Concatenate each text's mean token vector with the mean element-wise product of adjacent vectors.

        The first half captures content and the second captures repetitiveness. Empty texts yield zeros.
        """
        slots, dimensions = self.table.shape
        tokens = _tokenize(texts)
        token_slots = _hash_to_slots(tokens, slots)
        pooled = np.zeros((len(texts), 2, dimensions), np.float32)
        for sums, (start, end) in zip(pooled, pairwise(tokens.bounds.tolist())):
            for offset in range(start, end, _TOKENS_PER_RUN):
                vectors = self.table.take(
                    token_slots[offset : min(offset + _TOKENS_PER_RUN + 1, end)], axis=0
                )
                sums[0] += np.einsum("td->d", vectors[:_TOKENS_PER_RUN])
                sums[1] += np.einsum("td,td->d", vectors[:-1], vectors[1:])
        return (
            pooled.reshape(len(texts), 2 * dimensions)
            / np.maximum(tokens.counts, 1, dtype=np.float32)[:, None]
        )

    def pooled(self, text: Column | str) -> Column:
        """Apply `pool` to a text column and return an array column."""

        def pool_batch(texts: pa.Array) -> pa.Array:
            matrix = self.pool(texts)
            return as_lists(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
            )

        return make_text_udf(pool_batch, "array<float>")(text)


def learn_word_vectors(
    documents: DataFrame, slots: int = 2**15, dimensions: int = 48, seed: int = 0
) -> WordVectors:
    """Learn word vectors from the immediate neighbours of every token in `documents`. Null texts are ignored."""
    index_entries = np.random.default_rng(seed).integers(
        2 * dimensions, size=(_INDEX_ENTRIES, slots)
    )
    columns = [f"d{dimension}" for dimension in range(dimensions)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each slot has two counters per dimension: one for +1 entries and one for -1 entries.
        counters = np.zeros((slots, 2, dimensions), np.int64)
        for texts in (
            texts for batch in batches for texts in text_slices(batch["text"])
        ):
            tokens = _tokenize(texts)
            token_slots = _hash_to_slots(tokens, slots)
            in_same_text = np.diff(tokens.owners) == 0
            left = token_slots[:-1][in_same_text]
            right = token_slots[1:][in_same_text]
            for target, context in ((left, right), (right, left)):
                np.add.at(
                    counters.ravel(),
                    (
                        target * 2 * dimensions + index_entries.take(context, axis=1)
                    ).ravel(),
                    1,
                )
        sums = counters[:, 0] - counters[:, 1]
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_slots, *np.ascontiguousarray(sums[nonzero_slots].T)],
            ["slot", *columns],
        )

    partial_sums = documents.select("text").mapInArrow(
        sum_partition, ", ".join(f"{name} bigint" for name in ["slot", *columns])
    )
    totals = (
        partial_sums.groupBy("slot")
        .agg(*[F.sum(name).alias(name) for name in columns])
        .toArrow()
        .sort_by("slot")
    )
    vectors = _l2_normalise(
        np.column_stack([totals[name].to_numpy() for name in columns]).astype(float)
    )
    table = np.zeros((slots, dimensions), np.float32)
    # Frequent words co-occur with almost every token, so subtract the mean to remove the shared component.
    table[totals["slot"].to_numpy()] = _l2_normalise(
        vectors - vectors.sum(axis=0) / max(len(vectors), 1)
    )
    return WordVectors(table)


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into runs of letters and runs of other non-whitespace characters, preserving case."""
    words = Words.of(texts)
    return words.rewritten(
        pc.replace_substring_regex(words.vocabulary, r"[^\pL\pM]+", r" \0 ")
    )


def _hash_to_slots(tokens: Words, slots: int) -> np.ndarray:
    return (tokens.hashes() % np.uint64(slots)).view(np.int64)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

"""Exact top-k inner product search, using branch-and-bound over vectors in a columnar layout.

Queries and candidates are partitioned into blocks of bounded size, and each task processes one block
of each, accumulating scores a few dimensions at a time. By the Cauchy-Schwarz inequality the remaining
dimensions can add at most the product of the two vectors' remaining norms, so a candidate that
cannot reach the k-th best score is pruned, and its later dimensions are never read.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.functions.draws import random_int
from kithlens.llm.corpus import dedupe_by_key
from kithlens.llm.words import list_lengths
from kithlens.operators.ordering import top_k_per_group
from kithlens.session import shuffle_partitions

# Target number of vector components per block, regardless of dimensionality.
BLOCK_VALUES = 2**19
DIMENSIONS_PER_STEP = 8

# With squared norms below this, every partial score fits in 64 bits.
_MAX_MASS = 9.2e18


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return (vec_id, vector), quantizing each component x of `embedding` to the integer floor(scale * x).

    A row is dropped if its id or vector is null, if a component is null or not finite, or if its
    scores could overflow 64 bits. Duplicate ids keep the smallest vector. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x) < _MAX_MASS
    deduped = dedupe_by_key(
        embeddings.select("vec_id", "embedding").filter(is_valid), "vec_id", "embedding"
    )
    return deduped.select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` candidates by inner product.

    Both inputs must be in the format returned by `quantize`. A query never matches its own id, and
    ties go to the smaller vec_id. If there are fewer than `k` candidates, all are returned. Shorter
    vectors are zero-padded. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    block_counts = {
        "query_block": _num_blocks(queries, block_values),
        "candidate_block": _num_blocks(candidates, block_values),
    }

    def group_by_block_pair(vectors: DataFrame, block_col: str, other_block_col: str):
        replicated = vectors.select(
            # Fresh aliases avoid ambiguous column references when both sides come from the same DataFrame.
            *[F.col(name).alias(name) for name in ("vec_id", "vector")],
            random_int(block_counts[block_col], 0, block_col, "vec_id")
            .cast("int")
            .alias(block_col),
            F.explode(
                F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
            ).alias(other_block_col),
        )
        # Block pairs are small but CPU-intensive, so the partitions must not be coalesced by size.
        return replicated.repartition(
            shuffle_partitions(vectors.sparkSession), *block_counts
        ).groupBy(*block_counts)

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_block(query_rows, candidate_rows, k)

    grouped = group_by_block_pair(
        queries, "query_block", "candidate_block"
    ), group_by_block_pair(candidates, "candidate_block", "query_block")
    block_results = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    top_k = top_k_per_group(block_results, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class VerticalBlock:
    """Candidate vectors stored one row per dimension, by descending sum of squares so that bounds tighten early."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._remaining = _remaining_norms(self._columns)
        self.components_read = 0

    def best(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` candidates, excluding `query_id`."""
        query = query[self._order]
        remaining_norms = _remaining_norms(query)
        active = np.flatnonzero(self._ids != query_id)
        scores = np.zeros(len(active), query.dtype)
        lower_bound = -np.inf
        for step, start in enumerate(range(0, len(query), DIMENSIONS_PER_STEP)):
            dimensions = slice(start, start + DIMENSIONS_PER_STEP)
            values = self._columns[dimensions].take(active, axis=1)
            scores += query[dimensions] @ values
            self.components_read += values.size
            if len(active) > k:
                # Any k full scores give a lower bound on the k-th best, and the current top k give a tight one.
                current_top_k = active[np.argpartition(scores, -k)[-k:]]
                lower_bound = max(
                    lower_bound, (query @ self._columns[:, current_top_k]).min()
                )
                upper_bounds = scores + remaining_norms[step] * self._remaining[
                    step
                ].take(active)
                keep_mask = upper_bounds >= lower_bound - 1e-9 * abs(lower_bound)
                active = active[keep_mask]
                scores = scores[keep_mask]
        top_k = np.lexsort((self._ids[active], -scores))[:k]
        return self._ids[active[top_k]], scores[top_k].astype(np.int64)


def _remaining_norms(columns: np.ndarray) -> np.ndarray:
    """Return the norm of the dimensions left after each step, slightly inflated to absorb rounding error."""
    squared_norms = np.add.reduceat(
        np.square(columns, dtype=float), np.arange(0, len(columns), DIMENSIONS_PER_STEP)
    )
    suffix_sums = np.zeros_like(squared_norms)
    suffix_sums[:-1] = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
    return np.sqrt(suffix_sums) * (1 + 1e-9)


def _search_block(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    vector_arrays = [
        rows["vector"].combine_chunks() for rows in (query_rows, candidate_rows)
    ]
    num_dims = max(list_lengths(vectors).max(initial=1) for vectors in vector_arrays)
    queries, candidates = (_pad_vectors(vectors, num_dims) for vectors in vector_arrays)
    # Doubles multiply much faster than integers, and are exact as long as no sum can reach 2 ** 53.
    if (
        int(np.abs(queries).max(initial=0))
        * int(np.abs(candidates).max(initial=0))
        * int(num_dims)
        < 2**53
    ):
        queries = queries.astype(float)
        candidates = candidates.astype(float)
    block = VerticalBlock(candidate_rows["vec_id"].to_numpy(), candidates)
    results = [np.zeros((3, 0), np.int64)]
    for query_id, query in zip(query_rows["vec_id"].to_numpy(), queries, strict=True):
        ids, scores = block.best(query_id, query, k)
        results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _pad_vectors(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < list_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _num_blocks(vectors: DataFrame, block_values: int) -> int:
    num_rows, num_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(num_rows * (num_dims or 1) / block_values))

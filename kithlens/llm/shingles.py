"""Word shingling of documents, and Jaccard comparison of a bounded number of shingle sets within one task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from kithlens.llm.words import (
    Words,
    as_lists,
    dense_codes,
    list_lengths,
    offsets,
    sorted_distinct,
    make_text_udf,
)

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column | str, width: int, sample_percent: int = 100) -> Column:
    """Return a struct (digest, size, shingles) for a text's distinct `width`-word shingles, with A-Z lower-cased.

    A text with fewer words has a single shingle of all of them, and one without words has none.
    Shingles are 64-bit hashes, and `digest` is a 128-bit hash of the whole set. `shingles` contains those
    in the lowest `sample_percent` of the hash range, so sampling is consistent across sets.
    """
    max_hash = np.uint64((2**64 - 1) * min(sample_percent, 100) // 100)

    def compute(texts: pa.Array) -> pa.StructArray:
        sets = list(_hash_shingle_sets(Words.of(pc.ascii_lower(texts)), width))
        sampled = [hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets]
        return pa.StructArray.from_arrays(
            [
                pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                pa.array(map(len, sets), pa.int64()),
                as_lists(
                    np.concatenate(sampled).view(np.int64),
                    offsets([len(hashes) for hashes in sampled]),
                ),
            ],
            ["digest", "size", "shingles"],
        )

    return make_text_udf(compute, "digest binary, size bigint, shingles array<bigint>")(
        text
    )


def are_similar(overlap, size, other_size, threshold_percent: int):
    """Return whether sets with these sizes and overlap have a Jaccard similarity of at least `threshold_percent`."""
    return 100 * overlap >= threshold_percent * (size + other_size - overlap)


def verified_links(
    tile: pa.Table, threshold_percent: int, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, similar rows) as indices into `tile` (size, own, prefix, shingles), without duplicate pairs.

    Sets with the same size and prefix form a group. The length, prefix and position filters run once
    per pair of groups, and members of the pairs that pass are compared exactly. Rows with equal
    `labels` are not compared, and the caller may merge labels between yields.
    """
    sizes = tile["size"].to_numpy()
    unshared_counts = tile["own"].to_numpy()
    prefixes = tile["prefix"].combine_chunks()
    prefix_values = prefixes.flatten().to_numpy()
    rows_by_key = {}
    for row, (start, end) in enumerate(pairwise(offsets(list_lengths(prefixes)))):
        rows_by_key.setdefault(
            (sizes[row], prefix_values[start:end].tobytes()), []
        ).append(row)
    groups = [rows_by_key[key] for key in sorted(rows_by_key)]
    members = np.concatenate(groups)
    member_counts = np.array([len(group) for group in groups])
    group_offsets = offsets(member_counts)
    representatives = members[group_offsets[:-1]]
    set_sizes = sizes[representatives]
    shareable_counts = (sizes - unshared_counts)[representatives]
    suffix_lengths = shareable_counts - list_lengths(prefixes)[representatives]
    prefix_bits = _build_bitsets(prefixes)[representatives]
    set_bits = _build_bitsets(tile["shingles"].combine_chunks())

    for group, window_start in enumerate(
        np.searchsorted(100 * set_sizes, threshold_percent * set_sizes)
    ):
        window = slice(window_start, group + 1)
        prefix_overlap = _count_common_bits(prefix_bits[window], prefix_bits[group])
        # Any other common shingle lies after the prefix that ends first.
        max_overlap = prefix_overlap + np.maximum(
            suffix_lengths[window], suffix_lengths[group]
        )
        max_overlap = np.minimum(
            max_overlap, np.minimum(shareable_counts[window], shareable_counts[group])
        )
        is_candidate = (prefix_overlap > 0) & are_similar(
            max_overlap, set_sizes[window], set_sizes[group], threshold_percent
        )
        candidate_indices = group_offsets[window_start] + np.flatnonzero(
            np.repeat(is_candidate, member_counts[window])
        )
        for index in range(group_offsets[group], group_offsets[group + 1]):
            row = members[index]
            candidates = members[candidate_indices[candidate_indices < index]]
            candidates = candidates[labels[candidates] != labels[row]]
            is_similar = are_similar(
                _count_common_bits(set_bits[candidates], set_bits[row]),
                sizes[candidates],
                sizes[row],
                threshold_percent,
            )
            if is_similar.any():
                yield row, candidates[is_similar]


def _hash_shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    # Zero padding keeps shingles from crossing text boundaries, and completes the shingle of a short text.
    padded = np.zeros(len(words.codes) + width * len(words.bounds), np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = words.hashes()
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes ^= padded[shift : shift + len(hashes)]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    starts = words.bounds[:-1] + width * np.arange(len(words.counts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return (
        sorted_distinct(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )


def _build_bitsets(sets: pa.ListArray) -> np.ndarray:
    """Build one bitset per set, with a bit for each value that occurs in two or more sets."""
    codes = dense_codes(sets.flatten())
    is_shared = np.bincount(codes) > 1
    keep_mask = is_shared[codes]
    rows = np.repeat(np.arange(len(sets)), list_lengths(sets))[keep_mask]
    bits = offsets(is_shared)[codes[keep_mask]]
    width = int(is_shared.sum()) // 64 + 1
    matrix = np.zeros(len(sets) * width, np.uint64)
    np.add.at(
        matrix, rows * width + bits // 64, np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return matrix.reshape(-1, width)


def _count_common_bits(bitsets: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets & bitset).sum(axis=1, dtype=np.int64)

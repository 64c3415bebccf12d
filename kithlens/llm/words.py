"""Vectorized text processing on dictionary-encoded batches, so tasks avoid per-word Python loops."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate number of text bytes a task processes at a time. A longer text is never split.
SLICE_BYTES = 2 * 2**20


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `batch_fn`, which returns one value per text. Nulls are passed as empty strings."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in text_slices(texts)])

    return text_udf


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text i contains `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Build from one list of strings per text, dropping empty strings."""
        strings = lists.flatten()
        non_empty = pc.binary_length(strings).to_numpy() > 0
        encoded = (
            strings if non_empty.all() else strings.filter(non_empty)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets(non_empty)[offsets(list_lengths(lists))],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.diff(offsets(word_values)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]

    def rewritten(self, replacements: pa.Array) -> "Words":
        """Replace each vocabulary entry with the words, if any, of the corresponding string in `replacements`."""
        new_words = self.of(replacements)
        counts = new_words.counts[self.codes]
        starts = offsets(counts)
        indices = np.repeat(
            new_words.bounds[self.codes] - starts[:-1], counts
        ) + np.arange(starts[-1])
        return Words(
            new_words.vocabulary, new_words.codes[indices], starts[self.bounds]
        )

    def distinct(self) -> "Words":
        """Deduplicate the words within each text. Word order is not preserved."""
        pairs = sorted_distinct(self.owners << 32 | self.codes)
        return Words(
            self.vocabulary,
            pairs & 0xFFFFFFFF,
            np.searchsorted(pairs, np.arange(len(self.bounds)) << 32),
        )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    result = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=result[1:])
    return result


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy()


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array from flat `values`, using `bounds` as the list offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique`, which hashes integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def dense_codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode `values` as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in slices of about `SLICE_BYTES`, replacing nulls with empty strings."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:end].cast(pa.string()).fill_null("")

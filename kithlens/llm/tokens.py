"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Sequence
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kithlens.llm.words import offsets, make_text_udf

# Maximum size of an encoder's cache of words and their token ids.
CACHE_BYTES = 32 * 2**20

# Tokenizer results are large objects, so limit the number of words encoded per call.
_WORDS_PER_CALL = 512

# Each batch adds an Arrow chunk to the cache, which slows lookups slightly. Compact above this count.
_MAX_CHUNKS = 64

_EMPTY_WORD_TABLE = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
_ENDS_WORD = np.isin(np.arange(256), list(b".,;:!?\n"))


def read_tokenizer(name: str) -> bytes:
    """Read a tokenizer file by path or by name in $TOKENIZER_DIR. Its contents are sent to the tasks."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


class Encoder:
    """Encodes texts as little-endian token ids using a `tokenizers` file, appending `end_id` to each.

    With `by_word`, each distinct word is encoded once and cached. This matches encoding the whole text
    as long as no token spans a word and the space or punctuation after it, which holds for byte-level
    and word-level BPE. Disable it for tokenizers that have multi-word tokens or add a prefix.
    With `literal_specials`, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        tokenizer: str,
        end_id: int,
        id_bytes: int = 4,
        by_word: bool = True,
        literal_specials: bool = False,
    ):
        self.dtype = np.dtype(f"<u{id_bytes}")
        self.end_id = end_id
        self._definition = read_tokenizer(tokenizer)
        self._by_word = by_word
        self._literal_specials = literal_specials
        self._tokenizer: Tokenizer | None = None
        self._known = _EMPTY_WORD_TABLE
        self._unused_for = np.zeros(0, np.int32)
        loaded_tokenizer = self._load()
        if (
            max(end_id, loaded_tokenizer.get_vocab_size() - 1)
            > np.iinfo(self.dtype).max
        ):
            raise ValueError(f"the ids of {tokenizer} do not fit in {id_bytes} bytes")
        self._token_bytes = _token_bytes(loaded_tokenizer)

    def __call__(self, texts: pa.Array) -> pa.Array:
        self._tokenizer = self._tokenizer or self._load()
        if self._by_word:
            words, text_offsets = _split_into_words(texts)
            words = words.dictionary_encode()
            ids = self._look_up(words.dictionary).take(words.indices)
            ids = _split_bytes(
                ids.buffers()[2],
                offsets(pc.binary_length(ids).to_numpy())[text_offsets],
            )
        else:
            ids = self._encode_each(texts)
        return pc.binary_join_element_wise(
            ids, np.array(self.end_id, self.dtype).tobytes(), b""
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, tokenizing only the cache misses."""
        word_indices = pc.index_in(self._known["word"], words)
        is_hit = word_indices.is_valid()
        cached = self._known.select(["ids"]).filter(is_hit)
        order = [word_indices.drop_null().to_numpy()]
        is_miss = np.bincount(order[0], minlength=len(words)) == 0
        can_concat = pc.and_not(
            pc.starts_with(words, " "),
            pc.utf8_is_space(pc.utf8_slice_codeunits(words, -1)),
        )
        can_concat = can_concat.to_numpy(zero_copy_only=False)
        new_entries = [_EMPTY_WORD_TABLE]
        for mask, encode in (
            (can_concat, self._encode_together),
            (~can_concat, self._encode_each),
        ):
            order.append(np.flatnonzero(is_miss & mask))
            for start in range(0, len(order[-1]), _WORDS_PER_CALL):
                batch = words.take(order[-1][start : start + _WORDS_PER_CALL])
                new_entries.append(pa.table({"word": batch, "ids": encode(batch)}))
        new_entries = pa.concat_tables(new_entries).combine_chunks()
        self._remember(new_entries, is_hit.to_numpy())
        combined = pa.concat_tables([cached, new_entries.select(["ids"])])
        return combined["ids"].take(np.argsort(np.concatenate(order))).combine_chunks()

    def _remember(self, new_entries: pa.Table, is_hit: np.ndarray) -> None:
        """Cache new words. LRU eviction lets the cache adapt to a change of language or topic."""
        self._known = pa.concat_tables([self._known, new_entries])
        self._unused_for = np.append(
            (self._unused_for + 1) * ~is_hit, np.zeros(len(new_entries), np.int32)
        )
        while self._known.nbytes > CACHE_BYTES:
            is_recent = np.zeros(len(self._known), bool)
            is_recent[
                np.argsort(self._unused_for, kind="stable")[: len(is_recent) * 7 // 8]
            ] = True
            self._known, self._unused_for = (
                self._known.filter(is_recent),
                self._unused_for[is_recent],
            )
            pa.default_memory_pool().release_unused()
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(encoding.ids, self.dtype).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode the words as one concatenated text and split the ids by offset, which halves the cost.

        Each word must start with a space and must not end with whitespace.
        """
        text = "".join(words.to_numpy(zero_copy_only=False))
        if self._token_bytes is None:
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(encoding.ids, self.dtype)
            word_lengths = pc.utf8_length(words)
            token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        else:
            # Summing token lengths is much cheaper than having the tokenizer track offsets.
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = np.array(encoding.ids, self.dtype)
            word_lengths = pc.binary_length(words)
            token_starts = offsets(self._token_bytes[ids])
        bounds = token_starts.searchsorted(offsets(word_lengths.to_numpy()))
        return _split_bytes(pa.py_buffer(ids), bounds * self.dtype.itemsize)

    def _load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._literal_specials
        return tokenizer


def token_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Tokenize each document and split it into chunks of `capacity` tokens, the last of which may be shorter.

    Returns (doc_id, start, length, doc_tokens, ids), plus the `carried` columns copied to every chunk.
    Each token belongs to exactly one chunk, and `start` is the chunk's token offset in the document.
    Null or empty text yields only the end id. Rows with a null or duplicate `doc_id` are still encoded.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    id_bytes = encoder.dtype.itemsize
    # Each task gets a new copy of the encoder, but a broadcast value persists in its Python worker.
    # Store the first copy there so later tasks on that worker reuse the loaded tokenizer and word cache.
    worker_cache = documents.sparkSession.sparkContext.broadcast({})
    encode_udf = make_text_udf(
        lambda texts: worker_cache.value.setdefault("encoder", encoder)(texts), "binary"
    )
    encoded = documents.select("doc_id", *carried, encode_udf("text").alias("ids"))
    with_counts = encoded.withColumn(
        "doc_tokens", F.expr(f"length(ids) div {id_bytes}")
    )
    start = F.col("start")
    doc_tokens = F.col("doc_tokens")
    return with_counts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(capacity)))
    ).select(
        "doc_id",
        "start",
        F.least(doc_tokens - start, F.lit(capacity)).alias("length"),
        "doc_tokens",
        F.substring(
            "ids", (start * id_bytes + 1).cast("int"), capacity * id_bytes
        ).alias("ids"),
        *carried,
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if tokens may not match the input byte for byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
    ):
        return None
    vocabulary = tokenizer.get_vocab()
    has_affix = any(
        getattr(tokenizer.model, key, True)
        for key in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    has_irregular_tokens = any(
        token.lstrip or token.rstrip or not token.content.isascii()
        for token in added_tokens
    )
    if (
        has_affix
        or has_irregular_tokens
        or not vocabulary.keys() >= set(ByteLevel.alphabet())
    ):
        return None
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return token_lengths


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, zero-copy array of words, and return it with each text's offset into it.

    Splits occur before a space that follows visible ASCII or precedes a character that cannot be
    whitespace, and between an ASCII letter and a word terminator (`_ENDS_WORD`).
    """
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]]
    is_visible_ascii = (data > 0x20) & (data < 0x7F)
    # In UTF-8, all non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3.
    starts_non_whitespace = (
        is_visible_ascii | ((data > 0xC2) & (data < 0xE1)) | (data > 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (
        is_visible_ascii[:-2] | starts_non_whitespace[2:]
    )
    lowercased = data[:-1] | 0x20
    is_boundary[1:-1] |= (
        (lowercased >= ord("a")) & (lowercased <= ord("z")) & _ENDS_WORD[data[1:]]
    )
    is_boundary[bounds - bounds[0]] = True
    word_offsets = np.flatnonzero(is_boundary) + bounds[0]
    return _split_bytes(data_buffer, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, bounds
    )


def _split_bytes(buffer: pa.Buffer, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds.astype(np.int32)), buffer],
    )

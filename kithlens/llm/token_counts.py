"""Exact token counts, with large documents encoded as overlapping chunks across many tasks.

A chunk encoded on its own may tokenize differently near its ends, so adjacent chunks are spliced at a
*stable* boundary in their overlap: a position that no merge can cross, which guarantees that the tokens
on one side do not depend on the text on the other. Both chunks use the first stable boundary at or after
their nominal cut, and count their own side of it using token offsets. If the overlap contains no stable
boundary, as inside a long run of one letter, the chunk is retried with a wider overlap, up to the end of
the text if necessary.
"""

import re
from abc import ABC, abstractmethod
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kithlens.llm.tokens import read_tokenizer
from kithlens.llm.words import make_text_udf
from kithlens.storage.scratch import ScratchParts, materialize

CHUNK_BYTES = 32 * 2**10
OVERLAP_BYTES = 256

# The factor by which an overlap grows when it contains no stable boundary.
WIDENING = 16

# The marker SentencePiece uses for a space inside a piece.
_SPACE = "▁"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# A space or line break right after a letter or digit.
_WORD_END = re.compile(r"(?<=[^\W_])[ \n]")


class ChunkCounter(ABC):
    """Counts tokens in texts and their chunks. Verifying a boundary requires `reach` characters on either side."""

    def __init__(self, reach: int):
        self._reach = reach
        # A chunk starts this many bytes before its cut, so that a boundary at the cut itself can be verified.
        self.lead_bytes = 4 * (reach + 1)

    @staticmethod
    def of(tokenizer: str) -> "ChunkCounter":
        """Create a counter for a `tokenizers` file if the name ends in .json, otherwise for a SentencePiece model."""
        return (
            WordEndCounter(tokenizer)
            if tokenizer.endswith(".json")
            else PieceCounter(tokenizer)
        )

    @abstractmethod
    def count_whole(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""

    def count_chunk(
        self, chunk: bytes, cut: int, next_cut: int, reaches_end: bool
    ) -> int | None:
        """Count the tokens between the first stable boundaries at or after the byte offsets `cut` and `next_cut`.

        Return None if the overlap is too short.
        """
        # Only the characters at the two ends of the chunk can be truncated.
        text = chunk.decode(errors="ignore")
        cut, next_cut = (
            len(chunk[:offset].translate(None, _CONTINUATION_BYTES))
            for offset in (cut, next_cut)
        )
        verifiable_end = len(text) if reaches_end else len(text) - self._reach
        if verifiable_end < next_cut and not reaches_end:
            return None
        starts = self._token_starts(text)
        start_token = (
            self._first_stable_token(text, starts, cut, next_cut) if cut else 0
        )
        if start_token is None:
            # An earlier chunk covers this one entirely.
            return 0
        end_token = self._first_stable_token(text, starts, next_cut, verifiable_end)
        if end_token is None:
            return len(starts) - start_token if reaches_end else None
        return end_token - start_token

    @abstractmethod
    def _token_starts(self, text: str) -> list[int]:
        """Return the character offset of each token in the text."""

    @abstractmethod
    def _first_stable_token(
        self, text: str, starts: list[int], low: int, high: int
    ) -> int | None:
        """Return the number of tokens before the first stable boundary in [`low`, `high`), or None if there is none."""


class PieceCounter(ChunkCounter):
    """Token counter for a SentencePiece model that does no normalization other than marking spaces.

    A boundary is stable if no vocabulary piece matches the text across it.
    """

    def __init__(self, tokenizer: str):
        self._model = SentencePieceProcessor(model_proto=read_tokenizer(tokenizer))
        probe = " A  \ufb01e\u0301\n "
        if not self._model.normalize(probe).endswith(probe.replace(" ", _SPACE)):
            raise ValueError(
                f"{tokenizer} normalises texts, so no boundary in them can be proven stable"
            )
        if not self._model.is_byte(self._model.piece_to_id("<0x00>")):
            raise ValueError(
                f"{tokenizer} has no byte fallback, so it may merge unknown characters"
            )
        self._pieces = {
            self._model.id_to_piece(piece_id)
            for piece_id in range(self._model.get_piece_size())
        }
        super().__init__(reach=max(map(len, self._pieces)))

    def count_whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(len, self._model.encode(texts.to_pylist(), num_threads=1)), pa.int64()
        )

    def _token_starts(self, text: str) -> list[int]:
        return [
            start for start, _ in self._model.encode_as_offset_mapping(text)["offsets"]
        ]

    def _first_stable_token(
        self, text: str, starts: list[int], low: int, high: int
    ) -> int | None:
        marked_text = _SPACE + text.replace(" ", _SPACE)
        token_indices = range(bisect_left(starts, low), bisect_left(starts, high))
        return next(
            (
                index
                for index in token_indices
                if self._is_stable(marked_text, starts[index] + 1)
            ),
            None,
        )

    def _is_stable(self, marked_text: str, position: int) -> bool:
        return not any(
            marked_text[start:end] in self._pieces
            for start in range(position - 1, max(position - self._reach, -1), -1)
            for end in range(
                position + 1, min(start + self._reach, len(marked_text)) + 1
            )
        )


class WordEndCounter(ChunkCounter):
    """Token counter for a `tokenizers` file that pre-tokenizes into words, as byte-level and word-level BPE do.

    Merges stay inside a word, so the boundary between a word and the whitespace after it is stable.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_buffer(read_tokenizer(tokenizer))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = "a b\nc 1 2\n3 é  d\n\ne ."
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word_spans = (
            [span for _, span in pre_tokenizer.pre_tokenize_str(probe)]
            if pre_tokenizer
            else [(0, len(probe))]
        )
        if any(_WORD_END.search(probe[start:end]) for start, end in word_spans):
            raise ValueError(
                f"{tokenizer} does not split texts at word ends, so these cannot be proven stable"
            )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or _WORD_END.search(token.content) for token in added_tokens
        ):
            raise ValueError(
                f"{tokenizer} has an added token that reaches across the end of a word"
            )
        super().__init__(reach=1)

    def count_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(map(len, encodings), pa.int64())

    def _token_starts(self, text: str) -> list[int]:
        return [
            start
            for start, _ in self._tokenizer.encode(
                text, add_special_tokens=False
            ).offsets
        ]

    def _first_stable_token(
        self, text: str, starts: list[int], low: int, high: int
    ) -> int | None:
        word_end = _WORD_END.search(text, low, high)
        return bisect_left(starts, word_end.start()) if word_end else None


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row, with the same count as encoding its whole text at once.

    `tokenizer` is a SentencePiece model or a `tokenizers` file; BOS and EOS tokens are not counted.
    Texts of up to `chunk_bytes` are counted map-side; only longer ones are shuffled. A null text is
    treated as empty, with 0 tokens. Rows with null ids and duplicate rows are preserved, an empty
    input gives an empty result, and other columns are ignored.
    """
    if min(chunk_bytes, overlap_bytes) < 1:
        raise ValueError("chunk_bytes and overlap_bytes must be at least 1")
    counter = ChunkCounter.of(tokenizer)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    df = materialize(
        documents.select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            make_text_udf(counter.count_whole, "bigint")(
                F.when(n_bytes <= chunk_bytes, F.col("text"))
            ).alias("n_tokens"),
            F.when(n_bytes > chunk_bytes, F.col("text").cast("binary")).alias(
                "content"
            ),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    is_large = F.col("n_bytes") > chunk_bytes
    large_docs = df.filter(is_large)
    pending = large_docs.withColumn(
        "cuts", F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(chunk_bytes))
    )
    chunk_counts = ScratchParts(documents.sparkSession)
    needs_retry = F.col("n_tokens").isNull()
    while True:
        attempt = chunk_counts.add(
            _count_chunks(pending, counter, chunk_bytes, overlap_bytes),
            failed=F.count_if(needs_retry),
        )
        if not chunk_counts.metrics["failed"]:
            break
        pending = large_docs.join(
            attempt.filter(needs_retry)
            .groupBy("row")
            .agg(F.collect_list("cut").alias("cuts")),
            "row",
        )
        overlap_bytes *= WIDENING
    large_doc_counts = (
        chunk_counts.read()
        .groupBy("row", "doc_id", "n_bytes")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .drop("row")
    )
    return df.filter(~is_large).select(large_doc_counts.columns).union(large_doc_counts)


def _count_chunks(
    texts: DataFrame, counter: ChunkCounter, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Return (row, doc_id, n_bytes, cut, n_tokens) for the chunk at each of a text's `cuts`, counted in parallel."""

    @F.arrow_udf("bigint")
    def count_chunk_tokens(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [counter.count_chunk(**chunk.as_py()) for chunk in chunks], pa.int64()
        )

    cut = F.col("cut")
    start = F.greatest(cut - counter.lead_bytes, F.lit(0))
    end = F.least(cut + chunk_bytes + overlap_bytes, F.col("n_bytes"))
    chunk = F.struct(
        F.substring(
            "content", (start + 1).cast("int"), (end - start).cast("int")
        ).alias("chunk"),
        (cut - start).alias("cut"),
        (cut - start + chunk_bytes).alias("next_cut"),
        (end == F.col("n_bytes")).alias("reaches_end"),
    )
    keys = ["row", "doc_id", "n_bytes", "cut"]
    chunks = texts.withColumn("cut", F.explode("cuts")).select(
        *keys, chunk.alias("chunk")
    )
    return chunks.repartition("row", "cut").select(
        *keys, count_chunk_tokens("chunk").alias("n_tokens")
    )

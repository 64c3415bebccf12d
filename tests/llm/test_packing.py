import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kithlens.llm import queries, tokens
from kithlens.llm.packing import first_fit, pack_pieces
from kithlens.llm.shards import Shard, best_fit, read_sequences, write_shards
from kithlens.llm.tokens import Encoder, read_tokenizer, token_pieces
from kithlens.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from tests.support import to_multiset

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
END = 50256
TOKENIZERS = {
    name: Tokenizer.from_buffer(read_tokenizer(name)) for name in (WORD_BPE, BYTE_BPE)
}
ENCODERS = {name: Encoder(name, end_id=2) for name in TOKENIZERS}
FRAGMENTS = [
    *" \n\t\u00a0\u2003\x85\x1c\u0301aZ1.é日Σ😀",
    "  ",
    " İ",
    " word",
    ",",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(name, text):
    return TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sampled_from(list(TOKENIZERS)),
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1),
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoded = ENCODERS[name](pa.array(["skipped", *texts])[1:]).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        [*reference_token_ids(name, text), 2] for text in texts
    ]


def test_worker_reuses_word_cache_across_tasks(spark):
    class CacheProbeEncoder(Encoder):
        """Encoder that emits one token ID per text if its word cache is empty, and two otherwise."""

        def __call__(self, texts):
            ids = bytes(8 if len(self._known) else 4)
            super().__call__(texts)
            return pa.array([ids] * len(texts))

    num_tasks = 8 * spark.sparkContext.defaultParallelism
    documents = spark.range(num_tasks, numPartitions=num_tasks).selectExpr(
        "id AS doc_id", "concat('word ', id) AS text"
    )
    pieces = token_pieces(documents, CacheProbeEncoder(WORD_BPE, end_id=2), 4).collect()
    assert len(pieces) == num_tasks
    assert sum(piece.length == 1 for piece in pieces) <= num_tasks // 2


def test_full_cache_evicts_least_recently_used_words(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 4000)
    encoder = Encoder(WORD_BPE, end_id=2)
    for topic in range(30):
        text = " always" + "".join(f" t{topic}w{word}" for word in range(20))
        (ids,) = encoder(pa.array([text])).to_pylist()
        assert np.frombuffer(ids, "<u4").tolist() == [
            *reference_token_ids(WORD_BPE, text),
            2,
        ]
        assert encoder._known.nbytes <= 4000
    assert set(encoder._known["word"].to_pylist()) & {" always", " t0w0", " t29w0"} == {
        " always",
        " t29w0",
    }


@pytest.mark.parametrize("name", TOKENIZERS)
def test_non_ascii_words_are_cached_individually(name):
    encoder = Encoder(name, end_id=2)
    text = "да нет да 日本 été нет"
    (ids,) = encoder(pa.array([text])).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == [*reference_token_ids(name, text), 2]
    assert set(encoder._known["word"].to_pylist()) == {
        "да",
        " нет",
        " да",
        " 日本",
        " été",
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_tree_based_bin_packing_matches_linear_scan(lengths):
    for fit in (first_fit, best_fit):
        bin_loads = [0] * len(lengths)
        for length, chosen_bin, offset in zip(lengths, *fit(lengths, 20), strict=True):
            candidate_bins = [
                bin_index
                for bin_index, load in enumerate(bin_loads)
                if load + length <= 20
            ]
            assert offset == bin_loads[chosen_bin]
            assert (
                chosen_bin == candidate_bins[0]
                if fit is first_fit
                else offset == max(bin_loads[bin_index] for bin_index in candidate_bins)
            )
            bin_loads[chosen_bin] += length


def test_packing_plan_covers_each_token_once_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        generate_prose(0, 60_000),
        *[generate_prose(i, 9 * i) for i in range(150)],
    ]
    pieces = queries.packing_plan(
        with_conflicting_columns(make_documents(spark, texts))
    ).collect()
    expected_ids = [
        np.array([*reference_token_ids(WORD_BPE, text), 2], "<u4") for text in texts
    ]
    covered_tokens = [0] * len(texts)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            covered_tokens[piece.doc_id],
            len(expected_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            expected_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        covered_tokens[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert covered_tokens == list(map(len, expected_ids))
    assert max(sequence_lengths.values()) == 4096
    assert len(sequence_lengths) <= sum(covered_tokens) // 4096 + 2


def test_grouped_packing_is_efficient_and_independent_of_partitioning(spark):
    lengths = np.random.default_rng(0).integers(1, 60, 3000).tolist()
    rows = [(i, 0, length) for i, length in enumerate(lengths)] + [
        (None, 0, 5),
        (None, 0, 5),
        (1, 0, lengths[1]),
    ]
    pieces = create_local_dataframe(
        spark,
        [*rows, (7, 0, None), (8, 0, 0)],
        "doc_id bigint, start bigint, length bigint",
    )
    packed = to_multiset(pack_pieces(pieces, 100, group_pieces=300))
    assert packed == to_multiset(
        pack_pieces(pieces.repartition(7), 100, group_pieces=300)
    )
    assert to_multiset(row[:3] for row in packed.elements()) == to_multiset(rows)
    assert sum(lengths) / (100 * len({row[3] for row in packed})) > 0.98
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(pieces, 50)


@pytest.mark.parametrize("crowded_id", [None, 7])
def test_skewed_doc_id_is_distributed_across_groups(spark, crowded_id):
    rows = [(i, 0, 10) for i in range(2000)] + [(crowded_id, 0, 10)] * 1000
    pieces = create_local_dataframe(
        spark, rows, "doc_id bigint, start bigint, length bigint"
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "1 AS row", "2 AS salt", "3 AS key"),
        100,
        group_pieces=300,
    ).collect()
    assert to_multiset(row[:6] for row in packed) == to_multiset(
        (*row, 1, 2, 3) for row in rows
    )
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(rows)
    assert max(Counter(row.sequence_id % 10 for row in packed).values()) < 400


@pytest.mark.parametrize("crowded_id", [None, 7])
def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path, crowded_id):
    doc_ids = [*range(600), *[crowded_id] * 300]
    output_dir = str(tmp_path / "shards")
    documents = make_documents(spark, ["a b c"] * len(doc_ids), doc_ids)
    manifest = write_shards(
        documents, output_dir, ENCODERS[WORD_BPE], capacity=64, shard_text_bytes=7000
    ).collect()
    assert (
        max(entry.segments for entry in manifest)
        < 1.5 * len(doc_ids) / len(manifest)
        < 300
    )
    assert Counter(
        i for row in read_sequences(spark, output_dir).collect() for i in row.doc_ids
    ) == Counter(doc_ids)


def test_packing_preserves_token_ids(spark):
    pieces = token_pieces(
        make_documents(spark, ["a b c d e"]),
        Encoder(WORD_BPE, end_id=2, by_word=False),
        4,
    )
    token_bytes = b"".join(
        row.ids for row in pack_pieces(pieces, 4).orderBy("start").collect()
    )
    assert np.frombuffer(token_bytes, "<u4").tolist() == [
        *reference_token_ids(WORD_BPE, "a b c d e"),
        2,
    ]


def test_texts_round_trip_through_shards(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *[generate_prose(i, i) for i in range(90)],
    ]
    documents = with_conflicting_columns(
        make_documents(spark, texts, ids=[*range(len(texts) - 1), None])
    )
    output_dir = str(tmp_path / "shards")
    encoder = Encoder(BYTE_BPE, END, id_bytes=2, literal_specials=True)
    manifest = write_shards(
        documents, output_dir, encoder, capacity=128, shard_text_bytes=40_000
    ).collect()
    assert len(manifest) > 3
    pieces_by_doc_id = defaultdict(dict)
    for entry in manifest:
        shard = Shard.load(output_dir, entry.name)
        assert np.load(f"{output_dir}/{entry.name}.ids.npy", mmap_mode="r").shape == (
            entry.sequences,
            128,
        )
        positions = shard.position_ids().ravel()
        flat_ids = shard.ids.ravel()
        for segment, (offset, length) in enumerate(
            zip(shard.position_resets, np.diff(shard.cu_seqlens), strict=True)
        ):
            assert positions[offset : offset + length].tolist() == list(range(length))
            assert offset % 128 + length <= 128
            doc_id = (
                shard.doc_ids[segment] if shard.has_doc_id[segment] else len(texts) - 1
            )
            pieces_by_doc_id[doc_id][shard.doc_starts[segment]] = flat_ids[
                offset : offset + length
            ]
    for doc_id, text in enumerate(texts):
        *ids, last_id = np.concatenate(
            [piece for _, piece in sorted(pieces_by_doc_id[doc_id].items())]
        ).tolist()
        assert (TOKENIZERS[BYTE_BPE].decode(ids), last_id, END in ids) == (
            text or "",
            END,
            False,
        )
    assert (
        sum(entry.tokens for entry in manifest)
        / (128 * sum(entry.sequences for entry in manifest))
        > 0.98
    )
    with pytest.raises(FileExistsError):
        write_shards(documents, output_dir, encoder)


def test_read_sequences_returns_one_row_per_sequence(spark, tmp_path):
    documents = make_documents(
        spark, ["a b c d e f", "a b", None, None], ids=[1, 2, None, None]
    )
    write_shards(
        documents, str(tmp_path / "shards"), Encoder(WORD_BPE, end_id=2), capacity=5
    )
    assert [
        tuple(row)
        for row in read_sequences(spark, str(tmp_path / "shards"))
        .drop("input_ids")
        .collect()
    ] == [
        (0, 0, 5, [0, 5], [0], [1], [0]),
        (0, 1, 5, [0, 3, 5], [0, 3], [2, 1], [0, 5]),
        (0, 2, 2, [0, 1, 2], [0, 1], [None, None], [0, 0]),
    ]


def test_training_shards_query_preserves_total_token_count(spark, small_dir):
    expected = sum(
        len(reference_token_ids(BYTE_BPE, text)) + 1
        for text in read_column_by_doc_id(small_dir, "documents", "text").values()
    )
    assert (
        sum(row.n_tokens for row in queries.training_shards(spark, small_dir).collect())
        == expected
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    empty_df = make_documents(spark, [])
    output_dir = str(tmp_path / "shards")
    assert queries.packing_plan(empty_df).collect() == []
    assert (
        write_shards(empty_df, output_dir, Encoder(WORD_BPE, end_id=2)).collect() == []
    )
    assert read_sequences(spark, output_dir).collect() == []


def test_encoder_rejects_insufficient_id_bytes():
    with pytest.raises(ValueError, match="do not fit"):
        Encoder(BYTE_BPE, END, id_bytes=1)

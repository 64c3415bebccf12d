import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kithlens.llm import queries
from kithlens.llm.token_counts import ChunkCounter, count_tokens
from kithlens.llm.tokens import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from tests.support import to_multiset

MODEL = "piece_bpe_32k.model"
BPE_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
VOCABULARIES = [MODEL, *BPE_FILES]
SENTENCEPIECE_TOKENIZER = SentencePieceProcessor(model_proto=read_tokenizer(MODEL))
BPE_TOKENIZERS = {
    name: Tokenizer.from_buffer(read_tokenizer(name)) for name in BPE_FILES
}
COUNTERS = {name: ChunkCounter.of(name) for name in VOCABULARIES}
UNITS = [
    *"a -=\n1é日😀\U00030001▁\u0301\u00a0İΣ",
    "the ",
    "ab",
    "inter",
    "'ll",
    "<|endoftext|>",
]
RUNS = st.tuples(st.sampled_from(UNITS), st.integers(1, 70))


def reference_counts(text, name=MODEL):
    text = text or ""
    tokens = (
        SENTENCEPIECE_TOKENIZER.encode(text)
        if name == MODEL
        else BPE_TOKENIZERS[name].encode(text, add_special_tokens=False).ids
    )
    return len(text.encode()), len(tokens)


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(RUNS, min_size=1, max_size=8), st.integers(1, 90))
def test_total_token_count_is_independent_of_chunk_size(name, runs, chunk_bytes):
    text = "".join(unit * repeats for unit, repeats in runs)
    counter = COUNTERS[name]
    text_bytes, total = text.encode(), 0
    for chunk_start in range(0, len(text_bytes), chunk_bytes):
        window_start = max(chunk_start - counter.lead_bytes, 0)
        overlap = 1
        count = None
        while count is None:
            window_end = chunk_start + chunk_bytes + overlap
            overlap = overlap * 3
            count = counter.count_chunk(
                text_bytes[window_start:window_end],
                chunk_start - window_start,
                chunk_start + chunk_bytes - window_start,
                window_end >= len(text_bytes),
            )
        total += count
    assert (len(text_bytes), total) == reference_counts(text, name)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_count_chunk_returns_none_when_overlap_has_no_stable_boundary(name):
    assert (
        COUNTERS[name].count_chunk(b"word " + b"a" * 200, 0, 50, reaches_end=False)
        is None
    )
    assert COUNTERS[name].count_chunk(b"word " * 40, 0, 49, reaches_end=False) == 10


@pytest.mark.parametrize("name", VOCABULARIES)
def test_chunked_counts_match_full_text_counts(spark, name):
    adversarial_texts = [
        "x " + "a" * 3000 + " y",
        " " * 2500,
        "😀日本" * 400,
        generate_prose(0, 5000),
        "a" * 200,
        "a" * 201,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *adversarial_texts,
        adversarial_texts[0],
        adversarial_texts[0],
        adversarial_texts[3],
    ]
    ids = [*range(len(texts) - 3), 8, None, None]
    documents = with_conflicting_columns(make_documents(spark, texts, ids))
    expected = to_multiset(
        (doc_id, *reference_counts(text, name))
        for doc_id, text in zip(ids, texts, strict=True)
    )
    assert (
        to_multiset(count_tokens(documents, name, chunk_bytes=200, overlap_bytes=40))
        == expected
    )


def test_rejects_tokenizers_whose_tokens_can_span_words(tmp_path):
    phrase_tokenizer, no_split_tokenizer = (
        Tokenizer.from_buffer(read_tokenizer(BPE_FILES[0])) for _ in range(2)
    )
    phrase_tokenizer.add_tokens(["of the"])
    no_split_tokenizer.pre_tokenizer.use_regex = False
    for tokenizer, expected_error in (
        (phrase_tokenizer, "added token"),
        (no_split_tokenizer, "does not split"),
    ):
        tokenizer.save(path := str(tmp_path / "changed.json"))
        with pytest.raises(ValueError, match=expected_error):
            ChunkCounter.of(path)


def test_count_tokens_handles_long_text_and_empty_input(spark):
    text = generate_prose(1, 200_000)
    assert to_multiset(
        count_tokens(make_documents(spark, [text]), MODEL)
    ) == to_multiset([(0, *reference_counts(text))])
    assert count_tokens(make_documents(spark, []), MODEL).collect() == []


def test_token_counts_query_matches_reference(spark, medium_dir):
    counts = {
        doc_id: reference_counts(text)
        for doc_id, text in read_column_by_doc_id(
            medium_dir, "documents", "text"
        ).items()
    }
    expected = [
        (doc_id, num_bytes, num_tokens, num_tokens > 4096)
        for doc_id, (num_bytes, num_tokens) in counts.items()
    ]
    assert to_multiset(queries.token_counts(spark, medium_dir)) == to_multiset(expected)

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kithlens.llm import queries
from kithlens.llm.quality_rules import (
    fit_label_model,
    evaluate_quality,
    filter_quality_documents,
)
from kithlens.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_column_by_doc_id,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def junk(seed):
    """Generate one of three kinds of low-quality text, selected by the seed."""
    words = split_words(generate_prose(seed, 80))
    long_words = [word for word in words if len(word) > 5]
    return [" | ".join(long_words), "### ".join(words), "!! ".join(words).upper()][
        seed % 3
    ]


def test_base_signals_match_reference(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b\n", "#\r\n", " \n"], k=rng.randrange(90)))
        for _ in range(150)
    ]
    eight_gram = "a b c d e f g h "
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        eight_gram,
        eight_gram,
        eight_gram * 2,
        "a " * 9,
        generate_prose(1, 300_000) + generate_prose(1, 50),
    ]
    result = evaluate_quality(make_documents(spark, texts)).select(
        "doc_id", *BASE_SIGNAL_COLUMNS
    )
    assert to_multiset(result) == to_multiset(
        (i, *reference_base_signals(text)) for i, text in enumerate(texts)
    )


def test_base_check_threshold_boundaries(spark):
    def make_text(num_unique, num_repeated):
        return " ".join(
            [f"u{i}" for i in range(num_unique)]
            + [f"r{i}" for i in range(num_repeated)] * 2
        )

    result = evaluate_quality(
        make_documents(
            spark,
            [make_text(19, 0), make_text(20, 0), make_text(70, 15), make_text(69, 15)],
        )
    )
    assert [row.base_failed for row in result.orderBy("doc_id").collect()] == [
        True,
        False,
        False,
        True,
    ]


def test_label_model_estimates_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)[:, None]
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    coverage = 0.6
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < coverage)
    votes_df = create_local_dataframe(
        spark, votes.tolist(), "a int, b int, c int, d int, e int"
    )
    model = fit_label_model(votes_df, [F.col(name) for name in votes_df.columns])
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracies == pytest.approx(
        np.stack([accuracies, accuracies]) * coverage, abs=0.03
    )


def test_single_rule_violation_does_not_reject_good_document(spark):
    price_list = " ".join(
        f"${word}" if i % 8 == 0 else word
        for i, word in enumerate(split_words(generate_prose(0, 200)))
    )
    texts = [
        price_list,
        *[generate_prose(seed, 100) for seed in range(1, 60)],
        *map(junk, range(60, 75)),
    ]
    rows = evaluate_quality(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].objections == "symbols"
    assert [row.kept for row in rows] == [True] * 60 + [False] * 15


@pytest.mark.parametrize("good, bad", [(40, 0), (3, 60), (0, 30), (1, 0), (0, 0)])
def test_quality_filter_handles_class_imbalance(spark, good, bad):
    texts = [generate_prose(seed, 30 + 40 * seed) for seed in range(good)] + [
        junk(seed) for seed in range(bad)
    ]
    assert sorted(
        row.doc_id
        for row in filter_quality_documents(make_documents(spark, texts)).collect()
    ) == list(range(good))


def test_quality_filter_returns_rows_unchanged(spark):
    texts = [
        generate_prose(1, 50),
        generate_prose(1, 50),
        generate_prose(2, 50),
        junk(0),
        None,
    ]
    documents = with_conflicting_columns(
        make_documents(spark, texts, ids=[1, 1, None, 1, 2])
    )
    assert to_multiset(filter_quality_documents(documents)) == to_multiset(
        documents.collect()[:3]
    )


def test_quality_verdicts_query_agrees_with_ground_truth(spark, medium_dir):
    labels = read_column_by_doc_id(medium_dir, "labels", "quality")
    rows = queries.quality_verdicts(spark, medium_dir).collect()
    assert not any(row.kept and row.base_failed for row in rows)
    evaluation_rows = [
        row for row in rows if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in evaluation_rows]) > 0.99

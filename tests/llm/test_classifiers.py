import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kithlens.llm import queries
from kithlens.llm.corpus import labelled_sample, load_corpus_table
from kithlens.llm.quality_classifier import fit_quality, fit_temperature
from kithlens.llm.toxicity import counterfactuals, fit_toxicity
from kithlens.llm.training import sigmoid
from kithlens.llm.word_vectors import learn_word_vectors
from kithlens.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from tests.support import to_multiset

QUERIES = [
    (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    (queries.quality_scores, "quality", 4, 2, 0.7),
]


def make_labels(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id bigint, label int")


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in make_documents(spark, texts).select(model.score("text")).collect()
    ]


def test_counterfactuals_swap_whole_words_within_category():
    identity_terms = {"faith": ["hindu", "muslim", "sikh"], "person": ["man", "woman"]}
    assert counterfactuals("A Sikh man, many", identity_terms) == [
        "a hindu woman, many",
        "a muslim man, many",
        "a  , many",
    ]
    assert counterfactuals("nobody in particular", identity_terms) == []


def test_pairing_removes_false_positives_on_neutral_mentions(spark):
    # Synthetic biased corpus: two identity terms appear only in toxic texts, and a third only in non-toxic texts.
    rng = random.Random(0)
    insults = "idiot loser clown fool".split()
    toxic_texts = [
        f"{generate_prose(i, 6)} {rng.choice(['muslim', 'gay'])} {rng.choice(insults)}"
        for i in range(150)
    ]
    non_toxic_texts = [
        f"{generate_prose(i, 6)} {rng.choice(['christian', ''])} neighbour"
        for i in range(150, 500)
    ]
    documents = make_documents(spark, toxic_texts + non_toxic_texts)
    labels = make_labels(spark, enumerate([1] * 150 + [0] * 350))
    neutral_texts = ["my gay Muslim neighbour", "my Christian neighbour"]
    baseline_model, paired_model = (
        fit_toxicity(documents, labels, pairing=pairing) for pairing in (0, 1)
    )
    assert score_texts(spark, baseline_model, neutral_texts)[0] > 0.5
    first_score, second_score, *toxic_scores = score_texts(
        spark, paired_model, [*neutral_texts, "you IDIOT!", "christian loser"]
    )
    assert first_score < 0.05 and first_score == pytest.approx(second_score, abs=0.01)
    assert min(toxic_scores) > 0.9


def test_words_in_similar_contexts_have_similar_vectors(spark):
    templates = {
        "we feed the {} every morning": ("cat", "dog"),
        "prices rose by {} percent": ("five", "nine"),
    }
    texts = [
        template.format(word) for template, words in templates.items() for word in words
    ] + [generate_prose(0, 2000)]
    documents = make_documents(spark, texts)
    vectors = learn_word_vectors(documents)
    cat, dog, five = vectors.pool(pa.array(["cat", "dog", "five"]))
    assert cat @ dog > 0.9 > 0.5 > cat @ five
    assert np.array_equal(
        vectors.table, learn_word_vectors(documents.coalesce(1)).table
    )
    assert vectors.pool(pa.array(["cat five " * 9000])) == pytest.approx(
        vectors.pool(pa.array(["cat five " * 900])), abs=1e-3
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * log_odds, rng.random(20_000) < sigmoid(log_odds)
    ) == pytest.approx(3, rel=0.06)


def test_labelled_sample_respects_limits_and_drops_null_or_conflicting_labels(spark):
    documents = make_documents(
        spark, ["x" * 10] * 50 + ["y" * 1000, "z", None], ids=[*range(51), 0, None]
    )
    edge_case_labels = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 1)]
    labels = make_labels(spark, [(i, i % 2) for i in range(3, 51)] + edge_case_labels)
    assert sorted(
        row.doc_id for row in labelled_sample(documents, labels, 99, 0).collect()
    ) == [0, *range(3, 51)]
    assert labelled_sample(documents, labels, 7, 0).count() == 7
    assert [
        len(row.text)
        for row in labelled_sample(documents, labels, 99, 0, max_bytes=55).collect()
    ] == [10] * 5


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_edge_case_inputs_get_valid_scores(spark, fit):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 100_000)]
    documents = with_conflicting_columns(
        make_documents(spark, texts, ids=[*range(7), 1, None])
    )
    for labels in ([(i, i % 2) for i in range(7)], [(3, 1)]):
        scores = score_texts(spark, fit(documents, make_labels(spark, labels)), texts)
        assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert score_texts(
        spark, fit(make_documents(spark, []), make_labels(spark, [])), ["a text", None]
    ) == [0.5, 0.5]


@pytest.mark.parametrize("query, column, folds, fold, threshold", QUERIES)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, column, folds, fold, threshold
):
    labels = read_column_by_doc_id(medium_dir, "labels", column)
    rows = query(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )

    flipped_label = F.when(
        F.col("doc_id").isin([row.doc_id for row in held_out_rows]), 1 - F.col(column)
    ).otherwise(F.col(column))
    relabelled_df = load_corpus_table(spark, medium_dir, "labels").withColumn(
        column, flipped_label
    )
    relabelled_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents = load_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "text"
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(rows)

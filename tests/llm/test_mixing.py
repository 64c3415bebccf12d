import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kithlens.llm import queries
from kithlens.llm.mixing import (
    DIMENSIONS,
    UNKNOWN,
    lexical_topic,
    mix_documents,
    rake,
    sample_mixture,
)
from kithlens.sources.tables import create_local_dataframe
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    plan_uses_python,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset

CELL_SCHEMA = "source string, lang string, tokens bigint"


def compute_proportions(rows, dimension, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items()}


@pytest.mark.parametrize("max_cells", [100, 0])
def test_raking_converges_to_known_solution(spark, max_cells):
    # Raking preserves the odds ratio of 4, so equal marginals require cells in the ratio 2 : 1 : 1 : 2.
    cells = create_local_dataframe(
        spark,
        [("a", "en", 400), ("a", "fr", 100), ("b", "en", 50), ("b", "fr", 50)],
        CELL_SCHEMA,
    )
    raked_df = rake(
        cells,
        {"source": 0.0, "lang": {"en": 1, "fr": 1}},
        0.1,
        1e-3,
        max_cells_in_one_task=max_cells,
    )
    sampled_tokens = [
        row.tokens * row.probability
        for row in raked_df.orderBy("source", "lang").collect()
    ]
    assert sampled_tokens == pytest.approx([20, 10, 10, 20], rel=1e-4)


def test_raking_fully_samples_rare_values_and_excludes_values_without_targets(spark):
    cells = create_local_dataframe(
        spark,
        [("rare", "en", 10), ("big", "en", 1000), ("unnamed", "en", 990)],
        CELL_SCHEMA,
    )
    raked_df = rake(cells, {"source": {"rare": 1, "big": 1, "absent": 5}}, 0.5)
    assert {row.source: row.probability for row in raked_df.collect()} == pytest.approx(
        {"rare": 1, "big": 0.99, "unnamed": 0}, abs=1e-3
    )


def test_sample_matches_targets_across_three_dimensions(spark):
    rng = random.Random(0)
    rows = []
    for doc_id in range(30_000):
        source = rng.choices("abc", [6, 3, 1])[0]
        lang = rng.choices(["en", None], [4 if source == "a" else 1, 1])[0]
        rows.append(
            (
                doc_id,
                source,
                lang,
                rng.choice("xxy" if lang else "xyy"),
                rng.randint(1, 100),
            )
        )
    documents = create_local_dataframe(
        spark,
        rows,
        "doc_id bigint, source string, lang string, subject string, size int",
    )
    targets = {
        "source": {"a": 0.4, "b": 0.4, "c": 0.2},
        "lang": {"en": 0.5, UNKNOWN: 0.5},
        "topic": {"x": 0.4, "y": 0.6},
    }
    settings = {
        "targets": targets,
        "share": 0.35,
        "topic": F.col("subject"),
        "tokens": F.col("size"),
    }
    mixed_rows = mix_documents(documents, **settings).collect()
    for dimension, target in targets.items():
        assert compute_proportions(
            mixed_rows, dimension, lambda row: row.n_tokens * row.probability
        ) == pytest.approx(target, abs=1e-4)
        assert compute_proportions(
            mixed_rows, dimension, lambda row: row.n_tokens * row.selected
        ) == pytest.approx(target, abs=0.02)
    assert compute_proportions(mixed_rows, "selected", lambda row: row.n_tokens)[
        True
    ] == pytest.approx(0.35, abs=0.01)
    assert to_multiset(
        sample_mixture(documents.repartition(5), **settings)
    ) == to_multiset(r.document for r in mixed_rows if r.selected)


def test_edge_case_rows_get_valid_sampling_probabilities(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 100_000)]
    rows = [
        (i or None, text, None, "web" if i else "void", None)
        for i, text in enumerate(texts)
    ]
    documents = with_conflicting_columns(
        create_local_dataframe(spark, rows + rows[3:5], DOCUMENT_SCHEMA)
    )
    result = mix_documents(documents)
    mixed_rows = result.collect()
    assert to_multiset(row.document for row in mixed_rows) == to_multiset(documents)
    assert all(
        row.n_tokens == len(split_words(row.document.text))
        and 0 <= row.probability <= 1
        for row in mixed_rows
    )
    assert [
        (row.lang, row.topic, row.selected)
        for row in mixed_rows
        if row.source == "void"
    ] == [(UNKNOWN, UNKNOWN, False)]
    assert not plan_uses_python(result)
    assert sample_mixture(make_documents(spark, [])).collect() == []


def test_texts_with_the_same_vocabulary_share_a_topic(spark):
    texts = [
        f"{generate_prose(seed, 9)} {keyword * 20}"
        for keyword in ("glacier ", "orchestra ")
        for seed in range(10)
    ]
    topics = [
        row[0]
        for row in make_documents(spark, texts)
        .select(lexical_topic(F.col("text")))
        .collect()
    ]
    assert len(set(topics[:10])) == len(set(topics[10:])) == 1


def test_source_mixture_query_applies_temperature_sampling(spark, medium_dir):
    rows = queries.source_mixture(spark, medium_dir).collect()
    for dimension in DIMENSIONS:
        weights = {
            value: proportion**0.7
            for value, proportion in compute_proportions(
                rows, dimension, lambda row: row.n_tokens
            ).items()
        }
        target = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_proportions(
            rows, dimension, lambda row: row.n_tokens * row.probability
        ) == pytest.approx(target, rel=1e-3)

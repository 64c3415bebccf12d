import random
from itertools import combinations

import pytest

from kithlens.llm import queries
from kithlens.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    run_reference_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force(texts, width, percent):
    """Return the expected similar pairs of equivalence classes and the expected `components` rows."""
    shingle_sets = [shingles(text, width) for text in texts]
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    pairs = [
        (a, b)
        for a, b in combinations(sorted(set(class_ids)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    labels = list(class_ids)
    for a, b in pairs:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = (
            [min_label if label == max_label else label for label in labels]
            if min_label != max_label
            else labels
        )
    return pairs, [
        (i, len(shingle_sets[i]), labels[i], class_ids[i]) for i in range(len(texts))
    ]


def apply_random_edits(rng, text, num_edits):
    words = split_words(text)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(40)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate near-duplicates above and below each threshold, a dense cluster, and a chain of overlapping texts."""
    rng = random.Random(seed)
    texts = [
        apply_random_edits(
            rng, generate_prose(base_seed, 12 + 9 * base_seed), rng.randrange(4)
        )
        for base_seed in range(14)
        for _ in range(8)
    ]
    texts += [
        apply_random_edits(rng, generate_prose(99, 90), rng.randint(1, 3))
        for _ in range(120)
    ]
    chain_words = split_words(generate_prose(77, 200))
    texts += [" ".join(chain_words[start : start + 70]) for start in range(0, 120, 3)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "ONE",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, percent, part_shingles", [(3, 90, 3000), (5, 80, 2**19), (2, 50, 5000)]
)
def test_pairs_and_components_match_brute_force(spark, width, percent, part_shingles):
    texts = generate_near_duplicates(width)
    join = JaccardJoin(make_documents(spark, texts), width, percent, part_shingles)
    expected_pairs, expected_components = brute_force(texts, width, percent)
    assert to_multiset(join.pairs()) == to_multiset(expected_pairs)
    assert to_multiset(join.components()) == to_multiset(expected_components)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    texts = [
        make_text("a", 100),
        make_text("a", 90),
        make_text("b", 100),
        make_text("b", 89),
    ]
    assert to_multiset(
        JaccardJoin(make_documents(spark, texts), width=1, percent=90).pairs()
    ) == to_multiset([(0, 1)])


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    long_text = generate_prose(0, 150_000)
    short_text = generate_prose(1, 40)
    texts = [
        long_text,
        short_text,
        None,
        "",
        long_text + " more",
        short_text,
        short_text + " last",
        generate_prose(2, 40),
        short_text.upper(),
    ]
    documents = with_conflicting_columns(
        make_documents(spark, texts, ids=[1, 2, 3, 4, 5, 2, 2, None, 9])
    )
    assert to_multiset(JaccardJoin(documents).keep_one_per_component()) == to_multiset(
        documents.collect()[:4]
    )


def test_empty_input_produces_no_pairs_or_components(spark):
    join = JaccardJoin(make_documents(spark, []))
    assert join.components().collect() == join.pairs().collect() == []


def test_near_duplicate_components_query_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql("near_duplicate_components", medium_dir)
    assert to_multiset(
        queries.near_duplicate_components(spark, medium_dir)
    ) == to_multiset(expected)

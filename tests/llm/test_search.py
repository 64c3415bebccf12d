import math

import numpy as np
from pyspark.sql import functions as F

from kithlens.llm import queries
from kithlens.llm.search import VerticalBlock, quantize, top_k_search
from kithlens.sources.tables import create_local_dataframe
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import to_multiset


def search(spark, rows, k=5, **settings):
    vectors = quantize(
        with_conflicting_columns(
            create_local_dataframe(
                spark, rows, "vec_id bigint, embedding array<double>"
            )
        )
    )
    return to_multiset(
        top_k_search(vectors.filter(F.col("vec_id") % 5 == 0), vectors, k, **settings)
    )


def brute_force(rows, k=5):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    results = []
    for query_id, query in vectors.items():
        if query_id % 5 == 0:
            candidates = [
                (-sum(a * b for a, b in zip(query, v)), i)
                for i, v in vectors.items()
                if i != query_id
            ]
            results += [
                (query_id, rank, i, -score)
                for rank, (score, i) in enumerate(sorted(candidates)[:k], 1)
            ]
    return to_multiset(results)


def test_block_search_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.2, (300, 21)).tolist()
    vectors += [vectors[0]] * 100 + [[0.0] * 21] * 20 + [[], [0.5], [-0.001] * 30]
    rows = list(enumerate(vectors, -50))
    assert search(spark, rows, block_values=1500) == brute_force(rows)


def test_scores_exceeding_double_precision_are_exact(spark):
    rows = [(i, [5e6, (i * 7 % 11) / 256] + [1 / 256] * 10) for i in range(12)]
    assert search(spark, rows) == brute_force(rows)


def test_ignores_invalid_rows_and_duplicate_ids(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [-1.0, 0.5]), (2, [0.3, 0.3])]
    invalid_rows = [
        (5, None),
        (10, [1.0, None]),
        (15, [math.nan, 1.0]),
        (20, [-math.inf]),
        (25, [1e300]),
        (None, [1.0]),
    ]
    assert search(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], (1, [9.0, 9.0])]
    ) == brute_force(valid_rows)
    assert not search(spark, invalid_rows)
    assert not search(spark, valid_rows[:1])
    assert not search(spark, [])


def test_pruning_skips_most_components_when_few_dimensions_dominate():
    vectors = np.floor(
        np.random.default_rng(0).normal(size=(4000, 64))
        * 500
        * 0.9 ** np.arange(64)[::-1]
    )
    block = VerticalBlock(np.arange(4000), vectors)
    _, scores = block.best(0, vectors[0], 5)
    assert scores.tolist() == sorted(vectors[1:] @ vectors[0], reverse=True)[:5]
    assert block.components_read < vectors.size / 4


def test_nearest_vectors_query_matches_reference_sql(spark, medium_dir):
    assert to_multiset(queries.nearest_vectors(spark, medium_dir)) == to_multiset(
        run_reference_sql("nearest_vectors", medium_dir)
    )

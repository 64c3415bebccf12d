"""Check each query that has reference SQL against that SQL on edge-case, dense and empty tables."""

from functools import partial

import pytest

from kithlens.graph import queries as graph
from kithlens.loads import queries as loads
from kithlens.plans import queries as plans
from kithlens.plans import steps
from kithlens.streaming import queries as streaming
from tests.crowded_rows import generate_dense_rows
from tests.support import (
    PACKAGE_DIR,
    assert_matches_sql,
    selected_cases,
    run_concurrently,
    read_reference_sql,
    write_rows,
)

QUERIES = {
    **vars(steps),
    **vars(plans),
    **vars(loads),
    **vars(graph),
    **vars(streaming),
}

SQL_FILES = [
    path
    for name in ("graph", "loads", "plans", "streaming")
    for path in PACKAGE_DIR.glob(f"{name}/sql/*.sql")
]
SQL_NAMES = {path.stem: path.stem for path in sorted(SQL_FILES)} | {
    "friend_counts_by_shuffle": "friend_counts",
    "friend_counts_by_broadcast": "friend_counts",
    "stream_unvisited_friends": "unvisited_friends",
}


@pytest.fixture(scope="module")
def folders(odd_dir, tmp_path_factory):
    dense_dir = tmp_path_factory.mktemp("crowded")
    empty_dir = tmp_path_factory.mktemp("empty")
    for table_name, rows in generate_dense_rows(seed=0).items():
        write_rows(dense_dir / f"{table_name}.parquet", table_name, rows)
        write_rows(empty_dir / f"{table_name}.parquet", table_name, [])
    return {"odd": odd_dir, "crowded": str(dense_dir), "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(query, data):
        return QUERIES[query](spark, folders[data]).toArrow()

    cases = selected_cases(request, test_query_matches_its_sql)
    return run_concurrently(
        {(case["query"], case["data"]): partial(run_query, **case) for case in cases}
    )


@pytest.mark.parametrize("query", SQL_NAMES)
@pytest.mark.parametrize("data", ["odd", "crowded", "empty"])
def test_query_matches_its_sql(results, folders, query, data):
    result = results[query, data].result()
    assert_matches_sql(result, read_reference_sql(SQL_NAMES[query]), folders[data])
    assert result.num_rows or data != "odd"

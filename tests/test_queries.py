"""Test each built-in query against the DuckDB reference SQL defined in the same module."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from landfall.queries import all_queries
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test in this module. Small queries leave most cores idle, so four run at a time."""

    def run_query(name: str, dataset: str):
        return QUERIES[name](spark.newSession(), folders[dataset]).toArrow()

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, name, dataset):
    expected = run_sql(folders[dataset], STATEMENTS[name])
    assert_same_rows(results[name, dataset].result(), expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
@pytest.mark.parametrize("dataset", ["empty"])
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    results, name, dataset
):
    assert results[name, dataset].result().num_rows == 0

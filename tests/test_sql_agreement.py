"""Check that every query with reference SQL exactly matches that SQL's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from ordermill.cli import discover_queries
from tests.support import assert_same_table, run_sql

APPROXIMATE_QUERY_PACKAGES = ("ordermill.sketches", "ordermill.models")
EXACT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if not query.__module__.startswith(APPROXIMATE_QUERY_PACKAGES)
}


@pytest.fixture(
    scope="module",
    params=[
        "data_dir",
        "awkward_dir",
        pytest.param("empty_dir", marks=pytest.mark.exhaustive),
    ],
)
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, tables, request):
    """Yield a future per selected query, run concurrently since one query underutilizes Spark."""
    tests = [test for test in request.session.items if test.parent is request.node]
    selected_names = {test.callspec.params["name"] for test in tests}
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(lambda query: query(spark, tables).toArrow(), query)
            for name, query in EXACT_QUERIES.items()
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(results, tables, name):
    sql_module = import_module(
        EXACT_QUERIES[name].__module__.replace(".queries", ".sql")
    )
    expected = run_sql(getattr(sql_module, name.upper()), tables)
    assert_same_table(results[name].result(), expected)

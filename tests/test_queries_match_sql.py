"""Tests that each query with reference SQL returns the same schema and rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from isoclime.queries.registry import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [name for name in QUERIES if SQL[name]]


@pytest.fixture(scope="module")
def folders(sample_data, odd_tables) -> dict[str, str]:
    return {"sample": str(sample_data / "sf0.01"), "odd": odd_tables}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries. They run concurrently because a single query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(SQL[name], folders[tables])
    assert len(expected) > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)

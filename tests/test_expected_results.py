"""Compare every exact query with its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.catalog import QUERIES, get_expected_sql
from tests.compare import query_duckdb, assert_same_table

EXACT_QUERY_NAMES = [name for name, query in QUERIES.items() if get_expected_sql(query)]


def compare(spark, name, data_dir):
    query = QUERIES[name]
    assert_same_table(
        query(spark, data_dir), query_duckdb(data_dir, get_expected_sql(query))
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    executor = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            data_fixture = item.callspec.params["tables"]
            data_dir = request.getfixturevalue(data_fixture)
            futures[name, data_fixture] = executor.submit(
                compare, spark, name, data_dir
            )
    yield futures
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()

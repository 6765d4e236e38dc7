"""Tests that each query with reference SQL returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.support import assert_same_rows, run_sql
from tillscope.queries import find_queries, sql_of


@pytest.fixture(scope="module")
def awkward_data(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(spark, data_dir)
    return data_dir


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected tests' queries concurrently, as they are mostly idle on small data."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (query, data): pool.submit(run_query, query, request.getfixturevalue(data))
            for query, data in ((case["query"], case["data"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
@pytest.mark.parametrize("query", list(filter(sql_of, find_queries().values())))
def test_query_matches_reference_sql(results, request, query, data):
    expected = run_sql(sql_of(query), request.getfixturevalue(data))
    assert_same_rows(results[query, data].result(), expected)

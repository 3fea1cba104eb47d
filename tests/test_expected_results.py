"""Tests that every query with reference SQL returns the same rows and column types as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from roadpulse import expected_sql
from roadpulse.queries import all_queries
from tests.compare import assert_matches_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle."""

    @inheritable_thread_target(spark)
    def assert_matches_reference(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(assert_matches_reference, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & expected_sql.names()))
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()

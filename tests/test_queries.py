"""Check that each built-in query with a SQL definition returns the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from streamhealth.queries.catalog import discover_queries
from streamhealth.queries.definitions import list_sql_queries, load_query_sql
from tests.compare import assert_same_table, run_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield a future per selected query. Queries run concurrently, as each leaves most cores idle."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    selected_tests = (
        test for test in request.session.items if test.function is test_result
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_sql_queries())
def test_result(results, data_dir, name):
    assert_same_table(results[name].result(), run_sql(data_dir, load_query_sql(name)))


def test_every_sql_query_returns_rows_on_edge_case_data(odd_dir):
    assert [
        name
        for name in list_sql_queries()
        if not run_sql(odd_dir, load_query_sql(name))
    ] == []

"""Check that each named query exactly matches its reference SQL, where one exists."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from shelftrace.plans import estimates
from shelftrace.plans.catalog import get_named_queries
from tests.support import assert_same_rows, run_sql

QUERIES = get_named_queries()

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython"
)


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def test_only_estimates_lack_reference_sql():
    queries_without_sql = QUERIES.keys() - QUERIES_WITH_SQL
    assert {QUERIES[name].__module__ for name in queries_without_sql} == {
        estimates.__name__
    }


@pytest.fixture(scope="module")
def started(spark, request):
    """Yield query result futures for all selected tests.

    Small queries spend most of their time waiting, so several run concurrently.
    """

    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name](spark, data_dir)
        assert not UNSCALABLE_OPERATOR_PATTERN.search(
            result_df._jdf.queryExecution().executedPlan().toString()
        )
        return result_df.toArrow()

    tests = request.session.items
    selected_params = [
        test.callspec.params for test in tests if "started" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in map(itemgetter("name", "data"), selected_params)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(started, request, name, data):
    expected = run_sql(request.getfixturevalue(data), get_reference_sql(name))
    actual = started[name, data].result()
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(started, name, data):
    assert started[name, data].result().num_rows == 0

"""Tests that queries match their SQL definitions and handle an empty league."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from squadbook import definitions
from squadbook.operators.joins import broadcast_if_small
from tests.support import QUERIES, assert_matches_sql, get_executed_plan, fetch_sql_rows

QUERIES_WITH_SQL = [name for name in QUERIES if name in definitions.names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, data_dir):
    """Yield a future per selected query. Queries run in a thread pool because each mostly waits."""
    tests = [test for test in request.session.items if "results" in test.fixturenames]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, data_dir, name):
    assert_matches_sql(results[name].result(), definitions.sql(name), data_dir)


@pytest.mark.parametrize("name", ["points_means", "transfer_market"])
def test_query_matches_sql_with_broadcast_joins_disabled(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = QUERIES[name](session, awkward_dir)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_matches_sql(result_df.toArrow(), definitions.sql(name), awkward_dir)


def test_every_sql_definition_returns_rows_for_edge_case_league(awkward_dir):
    assert [
        name for name in QUERIES_WITH_SQL if not fetch_sql_rows(name, awkward_dir)
    ] == []


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_definition_returns_no_rows_for_empty_league(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []

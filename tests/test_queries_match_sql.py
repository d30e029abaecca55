"""Verify that each query with reference SQL matches it exactly on sample and edge-case data."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from playtally.plans import named_queries
from playtally.session import HOT_KEY_ROWS, overridden
from tests.comparison import assert_matches_sql, connect_duckdb

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}

# Force salted joins on the edge-case tables to exercise the code path used for large tables.
SALTED_JOIN_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "1"}
SETTINGS = {"awkward_dir": SALTED_JOIN_CONF, "sample_dir": {}}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently as small jobs leave cores idle."""

    def run_query(name, data_dir, spark_conf):
        session = spark.newSession()
        with overridden(session, spark_conf):
            return QUERIES[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name, tables = item.callspec.params["name"], item.callspec.params["tables"]
            data_dir = request.getfixturevalue(tables)
            futures[name, tables] = pool.submit(
                run_query, name, data_dir, SETTINGS[tables]
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_reference_sql(request, results, tables, name):
    actual = results.pop((name, tables)).result()
    assert actual.num_rows > 0
    assert_matches_sql(
        actual, connect_duckdb(request.getfixturevalue(tables)), STATEMENTS[name]
    )

"""Check that each query with a reference SQL statement returns the same columns, types and rows."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    CODEGEN_CONF,
    NO_BROADCAST_CONF,
    assert_tables_equal,
    settings,
    sql,
)
from tillwise.cli import discover_queries

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
CONF_BY_DATASET = {
    "sample": CODEGEN_CONF,
    "awkward": CODEGEN_CONF | NO_BROADCAST_CONF,
    "empty": CODEGEN_CONF,
}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def answers(request, spark):
    """Run the selected queries on one dataset, concurrently to save time.

    The edge-case ("awkward") dataset disables broadcast joins to exercise the large-table join paths.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_tests = request.session.items
    cases = (
        item.callspec.params for item in selected_tests if item.module is request.module
    )
    query_names = [case["name"] for case in cases if case["answers"] == request.param]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(6) as pool:
        return data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(answers, name):
    data_dir, futures = answers
    assert_tables_equal(futures[name].result(), sql(data_dir, SQL_STATEMENTS[name]))

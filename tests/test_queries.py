"""Tests that each query with reference SQL returns the same schema and rows as that SQL."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from motorbook.queries.catalog import all_queries
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def results(request, spark, warehouses):
    """Run the selected cases concurrently, since a single query on these small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name, warehouse):
        return QUERIES[name](spark, warehouses[warehouse]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["warehouse"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("warehouse", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, warehouses, name, warehouse):
    assert_matches_sql(
        results[name, warehouse].result(), warehouses[warehouse], STATEMENTS[name]
    )


def test_only_separately_tested_queries_lack_reference_sql():
    without_sql = (
        QUERIES.keys()
        - STATEMENTS.keys()
        - {"run_status_log", "dead_letter_redrive", "policy_live_transfer"}
    )
    assert {QUERIES[name].__module__ for name in without_sql} == {
        "motorbook.queries.estimates",
        "motorbook.queries.models",
    }

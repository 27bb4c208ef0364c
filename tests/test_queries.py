"""Tests that each query matches its SQL definition on realistic, edge-case and empty input."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortflow.plans.catalog import all_queries, sql_definition
from tests.compare import assert_matches_sql

QUERIES = all_queries()


def check(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    sql = sql_definition(QUERIES[name])
    if sql:
        assert_matches_sql(result, sql, data_dir)
    else:
        # Estimates and models have dedicated tests, so only check that they run without error.
        result.collect()


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def outcomes(request, spark):
    """Run the selected checks on one dataset concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if getattr(item, "function", None) is test_query
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, spark, name, data_dir) for name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []

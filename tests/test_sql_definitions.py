"""Test that every query with a SQL definition matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from civiclake.catalog import QUERIES
from civiclake.definitions import load_sql_definitions
from tests.comparing import assert_same_table, run_sql

DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def results(request, spark):
    """Yield a future of (actual, expected) per query, run concurrently as one small query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)

    def compute_actual_and_expected(name):
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(
            data_dir, DEFINITIONS[name]
        )

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            case["name"]: pool.submit(compute_actual_and_expected, case["name"])
            for case in selected_cases
            if case["results"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(results, name):
    assert_same_table(*results[name].result())

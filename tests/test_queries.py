"""Test every query that has an exact result against its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from postflow.operators import skew
from postflow.queries import QUERIES
from tests.comparing import SQL_DEFINITIONS, assert_matches_sql_definition

# Lower the hot key threshold for the edge-case dataset to cover both salted and unsalted joins.
HOT_KEY_ROWS = {"awkward_dir": 5, "sample_dir": skew.HOT_KEY_ROWS}


@pytest.fixture(scope="module", params=HOT_KEY_ROWS)
def checks(request, spark):
    """Check the selected queries on one dataset concurrently in one session; yield futures by name."""
    data_dir = request.getfixturevalue(request.param)
    tests = (test for test in request.session.items if "checks" in test.fixturenames)
    selected_queries = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def check_query(name):
        result = QUERIES[name](spark, data_dir).toArrow()
        assert result.num_rows > 0
        assert_matches_sql_definition(result, name, data_dir)

    threshold_patch = mock.patch.object(
        skew, "HOT_KEY_ROWS", HOT_KEY_ROWS[request.param]
    )
    with threshold_patch, ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(check_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(checks, name):
    checks[name].result()

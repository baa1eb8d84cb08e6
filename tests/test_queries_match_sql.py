"""Tests that each named query with reference SQL matches the DuckDB result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.catalog import discover_queries
from riskloom.operators.skew import MIN_SLICE_ROWS_SETTING
from tests.helpers import assert_same_rows, records, run_sql, get_reference_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

# Maps each dataset fixture to its Spark session config overrides.
SCENARIOS = {
    "small_dir": {},
    "awkward_dir": {
        MIN_SLICE_ROWS_SETTING: "4",
        "spark.sql.session.timeZone": "America/St_Johns",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently ahead of their tests, since a single query leaves most cores idle."""
    data_dirs = {scenario: request.getfixturevalue(scenario) for scenario in SCENARIOS}

    def run_query(scenario: str, name: str) -> list[dict]:
        session = spark.newSession()
        for setting, value in SCENARIOS[scenario].items():
            session.conf.set(setting, value)
        return records(QUERIES[name](session, data_dirs[scenario]))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["scenario"], case["name"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_query_matches_reference_sql(results, request, scenario, name):
    expected = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(scenario)
    )
    assert_same_rows(results[scenario, name].result(), expected)

"""Tests that each query with reference SQL matches its schema and rows and avoids expensive physical operators."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from marketloom.catalog import get_all_queries, get_sql_statement
from marketloom.reports.standard import BUSINESS_REPORTS
from marketloom.session import session_settings
from tests.support.compare import LARGE_DATA_SETTINGS, assert_matches_sql, physical_plan

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_sql_statement(query)
}
ORDERED_QUERIES = {
    *BUSINESS_REPORTS,
    "raw_load_audit",
    "revenue_reconciliation",
    "seller_segment_revenue",
}

# Scenario name -> (data directory fixture name, session settings).
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward_as_if_large": ("awkward_dir", LARGE_DATA_SETTINGS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dir_fixture, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(data_dir_fixture)
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def check_query(name: str) -> None:
        result_df = QUERIES_WITH_SQL[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
        )
        assert_matches_sql(
            result_df, QUERIES_WITH_SQL[name], data_dir, ordered=name in ORDERED_QUERIES
        )

    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()

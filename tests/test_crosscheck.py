"""Compare the built-in queries with independent reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from types import ModuleType

import pyarrow as pa
import pytest

from tallyward import crosscheck
from tallyward.clients import queries as clients
from tallyward.defects import queries as defects
from tallyward.market import queries as market
from tallyward.plans import queries as plans
from tallyward.plans import step_queries
from tallyward.portfolio import queries as portfolio
from tallyward.quality import check_queries
from tallyward.quality import queries as quality
from tallyward.quality.checks import standard_checks
from tallyward.sources import queries as sources
from tallyward.streaming import queries as streaming
from tests.comparison import assert_same_rows, connect, fetch
from tests.support import LARGE_DATA_SETTINGS, get_query_plan

STATEMENTS = crosscheck.load_statements()


def find_crosschecked_queries(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and name in STATEMENTS
    }


QUERIES = find_crosschecked_queries(
    quality,
    plans,
    step_queries,
    sources,
    check_queries,
    defects,
    market,
    portfolio,
    clients,
    streaming,
)
# These jobs already cover the individual steps and checks.
END_TO_END_JOBS = sorted(
    QUERIES.keys()
    - find_crosschecked_queries(step_queries).keys()
    - {check.name for check in standard_checks()}
)

# Edge-case tables also run with non-default session settings, which must not affect the results.
SESSION_SETTINGS = {
    "odd_data": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
}
CASES = [
    *[("small_data", name) for name in QUERIES],
    *[(data, name) for data in ("odd_data", "empty_data") for name in END_TO_END_JOBS],
]


@pytest.fixture(scope="module")
def outcomes(request, spark) -> dict[tuple[str, str], Future]:
    """Compute each selected case's query plan and rows concurrently, since small jobs mostly wait."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["data"]: request.getfixturevalue(case["data"]) for case in selected_cases
    }

    def run_query(data: str, name: str) -> tuple[str, pa.Table]:
        session = spark.newSession()
        for key, value in SESSION_SETTINGS.get(data, {}).items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dirs[data])
        return get_query_plan(result_df), result_df.toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            (case["data"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql_without_cross_joins_or_row_wise_udfs(
    request, outcomes, data, name
):
    plan, rows = outcomes[data, name].result()
    assert_same_rows(
        rows, fetch(connect(request.getfixturevalue(data)), STATEMENTS[name])
    )
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]

"""Compare sketch-based and sample-based estimates with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tallyward import crosscheck
from tallyward.portfolio.queries import approx_distinct_holders
from tallyward.quality.queries import (
    approx_hot_keys,
    approx_value_quantiles,
    sampled_failure_rates,
)
from tests.comparison import assert_rows, connect, fetch
from tests.support import settings


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_exact_results(data_dir: str, query_name: str) -> list[dict]:
    return fetch(
        connect(data_dir), crosscheck.load_statements()[query_name]
    ).to_pylist()


def test_approx_distinct_holders_are_within_tolerance(spark, data):
    holders = defaultdict(list)
    for row in fetch_exact_results(data, "stg_holdings"):
        if None not in (row["ticker"], row["client_id"], row["as_of_date"]):
            for month in (None, row["as_of_date"].replace(day=1)):
                holders[row["ticker"], month].append(row["client_id"])
    estimates = approx_distinct_holders(spark, data).collect()
    assert len(estimates) == len(holders)
    for ticker, month, row_count, estimate in estimates:
        assert row_count == len(holders[ticker, month])
        assert estimate == pytest.approx(
            len(set(holders[ticker, month])), rel=0.05, abs=1
        )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, data):
    holdings = fetch_exact_results(data, "stg_holdings")
    columns = ("client_id", "ticker", "as_of_date")
    counts = Counter(
        (column, str(row[column]))
        for row in holdings
        for column in columns
        if row[column] is not None
    )
    hot_keys = approx_hot_keys(spark, data).collect()
    assert {
        key for key, row_count in counts.items() if row_count >= 0.01 * len(holdings)
    } <= {row[:2] for row in hot_keys}
    for column, value, estimate, total in hot_keys:
        assert total == len(holdings)
        assert counts[column, value] >= 0.005 * total
        assert abs(estimate - counts[column, value]) <= 0.005 * total


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    groups = defaultdict(list)
    for row in fetch_exact_results(data, "fct_holding"):
        if row["market_value_cad"] is not None and math.isfinite(
            row["market_value_cad"]
        ):
            groups[row["as_of_date"].replace(day=1), row["currency"]].append(
                row["market_value_cad"]
            )
    estimates = approx_value_quantiles(spark, data).collect()
    assert len(estimates) == len(groups)
    for month, currency, n, min_value, *quantiles, max_value in estimates:
        values = sorted(groups[month, currency])
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for q, estimate in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_sampled_rates_are_within_sampling_error_and_deterministic(spark, data):
    holdings = fetch_exact_results(data, "stg_holdings")
    failure_counts = {
        "holding_currency_consistent": sum(
            row["currency_mismatch"] for row in holdings
        ),
        "holding_quantity_positive": sum(row["negative_quantity"] for row in holdings),
        "holding_client_fk": sum(
            row["orphan_client"]
            for row in fetch_exact_results(data, "holding_orphan_join")
        ),
    }
    estimates = sampled_failure_rates(spark, data).collect()
    assert sorted(row.check_name for row in estimates) == sorted(failure_counts)
    for check, total, n, rate in estimates:
        assert (
            total == len(holdings) and abs(n - total / 10) <= 2 * math.sqrt(total) + 1
        )
        if n == 0:
            assert rate is None
        else:
            p = failure_counts[check] / total
            assert abs(rate - p) <= 5 * math.sqrt(p * (1 - p) / n) + 3 / n
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        assert_rows(sampled_failure_rates(spark, data), estimates)

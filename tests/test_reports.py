"""Tests for market, portfolio, audit and history reports on a small synthetic dataset with hand-computed results."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta, timezone

import pytest

from tallyward.market import queries as market
from tallyward.portfolio import queries as portfolio
from tallyward.quality import queries as quality
from tests.comparison import assert_rows
from tests.sample_data import answer, write_tables


def jan(day: int) -> date:
    return date(2026, 1, day)


def midnight(day: int) -> datetime:
    return datetime(2026, 1, day, tzinfo=timezone.utc)


def closes(ticker: str, prices: list) -> list[tuple]:
    return [
        (str(jan(day)), ticker, str(price), "CAD")
        for day, price in enumerate(prices, 1)
    ]


def make_holding(
    holding_number: int,
    client_id: str,
    ticker: str,
    quantity: int,
    currency: str,
    day: int,
) -> tuple:
    return (
        f"H{holding_number}",
        client_id,
        ticker,
        str(quantity),
        "1",
        currency,
        str(jan(day)),
    )


def result(
    run_at: datetime,
    status: str,
    count: int | None,
    severity: str = "critical",
    run_id: str = "r",
) -> tuple:
    return (run_id, run_at, "c", severity, None, status, count, "")


# 5 January is a Monday, and the 8th is not a trading day. ELM.TO's last close is duplicated.
FIRM_TABLES = {
    "raw_fx_usdcad": [
        (str(jan(day)), rate)
        for day, rate in ((5, "1.25"), (6, "1.25"), (7, "1.25"), (9, "1.5"))
    ],
    "raw_prices": [
        *[
            (str(jan(day)), "ELM.TO", close, "CAD")
            for day, close in ((5, "10"), (9, "20"), (9, "20"))
        ],
        *[
            (str(jan(day)), "OAK", close, "USD")
            for day, close in ((5, "100"), (6, "0"), (7, "100"))
        ],
    ],
    "raw_advisors": [("A1", "Ada", branch) for branch in ("West", "East", "")],
    "raw_clients": [
        ("C1", "Ina", "Moss", "ina@example.com", "K1A 0B1", "on", "2008-09-18", "A1"),
        ("C2", "Tom", "Reed", None, "K1A 0B1", "ON", "2008-09-19", "A1"),
        ("C3", "Bo", "Yew", "bo@example.com", "K1A 0B1", "", "1900-01-01", "A9"),
    ],
    "raw_holdings": [
        make_holding(1, "C1", "ELM.TO", 10, "CAD", 5),
        make_holding(2, "C1", "OAK", 2, "USD", 5),
        make_holding(3, "C1", "ELM.TO", 4, "CAD", 9),
        make_holding(4, "C2", "OAK", 1, "CAD", 5),
        make_holding(5, "C0", "ELM.TO", 5, "CAD", 5),
        make_holding(6, "C3", "OAK", 1, "USD", 13),
        make_holding(7, "C3", "OAK", 3, "USD", 14),
        make_holding(8, "C3", "OAK", 3, "USD", 15),
    ],
    "dq_history": [
        result(midnight(5) - timedelta(seconds=1), "pass", 0),
        result(midnight(6), "error", None),
        *[
            result(midnight(day), "fail", count)
            for day, count in ((5, 10), (7, 10), (8, 20), (9, 30), (10, 46))
        ],
        result(midnight(19), "pass", 0),
    ],
}

EXPECTED = {
    market.series_extent: [
        ("prices", "ELM.TO", 3, 2, jan(5), jan(9)),
        ("prices", "OAK", 3, 3, jan(5), jan(7)),
        ("fx", "FXUSDCAD", 4, 4, jan(5), jan(9)),
    ],
    market.price_forward_fill: [
        (ticker, jan(day), close, jan(first_day), day > first_day)
        for ticker, close, first_day, last_day in [
            *[("ELM.TO", 10.0, 5, 8), ("ELM.TO", 20.0, 9, 16)],
            *[("OAK", 100.0, 5, 6), ("OAK", 100.0, 7, 14)],
        ]
        for day in range(first_day, last_day + 1)
    ],
    market.price_gap_runs: [("ELM.TO", jan(6), jan(7), 2), ("OAK", jan(6), jan(6), 1)],
    market.fx_staleness_by_holding: [
        ("H7", "USD", jan(14), jan(9), 5),
        ("H8", "USD", jan(15), jan(9), 6),
    ],
    portfolio.client_aum: [
        ("C1", jan(5), "A1", 2, 0, 350.0, 250.0, 0.0, False),
        ("C1", jan(9), "A1", 2, 0, 160.0, 0.0, 0.0, True),
        ("C2", jan(5), "A1", 1, 0, 100.0, 0.0, 100.0, True),
        *[
            ("C3", jan(day), "A9", 1, 1, 0.0, 0.0, 0.0, day == 15)
            for day in (13, 14, 15)
        ],
    ],
    portfolio.branch_aum_rollup: [
        ("advisor", "East", "A1", 2, 3, 260.0),
        ("advisor", None, "A9", 1, 1, 0.0),
        ("branch", "East", None, 2, 3, 260.0),
        ("branch", None, None, 1, 1, 0.0),
        ("firm", None, None, 3, 4, 260.0),
    ],
    portfolio.top_clients_per_advisor: [
        ("A1", 1, "C1", jan(9), 160.0, 8 / 13),
        ("A1", 2, "C2", jan(5), 100.0, 5 / 13),
    ],
    portfolio.aum_by_province_and_age: [
        ("ON", "18_to_39", 1, 1, 160.0),
        ("ON", "under_18", 1, 1, 100.0),
        (None, "unknown", 1, 1, 0.0),
    ],
    portfolio.ticker_exposure: [
        (jan(5), "ELM.TO", 2, 15, 150.0, 100.0, 0.3),
        (jan(5), "OAK", 2, 3, 350.0, 250.0, 0.7),
        (jan(9), "ELM.TO", 1, 8, 160.0, 160.0, 1.0),
    ],
    portfolio.position_changes: [
        ("C1", jan(9), "ELM.TO", jan(5), 10, 4, "reduced"),
        ("C1", jan(9), "OAK", jan(5), 2, 0, "closed"),
        ("C3", jan(14), "OAK", jan(13), 1, 3, "increased"),
    ],
    portfolio.daily_firm_aum: [
        *[(jan(day), 4, 4, 500.0) for day in range(5, 9)],
        *[(jan(day), 3, 3, 280.0) for day in range(9, 13)],
        *[
            (jan(13), 4, 4, 430.0),
            (jan(14), 4, 4, 730.0),
            (jan(15), 4, 2, 180.0),
            (jan(16), 4, 2, 180.0),
        ],
    ],
    quality.layer_reconciliation: [
        (jan(5), 4, 4, 18, 18, 4, True),
        (jan(9), 1, 2, 4, 8, 2, False),
        *[
            (jan(day), 1, 1, shares, shares, 0, True)
            for day, shares in ((13, 1), (14, 3), (15, 3))
        ],
    ],
    quality.orphan_exposure: [("C0", jan(5), 1, 1, 50.0, 0.1)],
    quality.currency_misstatement: [(jan(5), "CAD", 1, 100.0, 125.0, -25.0)],
    quality.unvalued_holding_causes: [
        (jan(day), "market_closed", 1, 1) for day in (13, 14, 15)
    ],
    quality.join_fanout_audit: [("ELM.TO", jan(9), 1, 2, 1, 1, 1)],
    quality.advisor_quality_scorecard: [
        ("A1", True, 2, 1, 5, 1, 2 / 7),
        ("A9", False, 1, 0, 3, 3, 0.75),
    ],
    quality.dq_incidents: [("c", midnight(5), midnight(10), midnight(19), 6, 1, 46)],
    quality.dq_weekly_trend: [
        ("c", date(2025, 12, 29), 1, 1, 0, 0, 1.0, 0.0, None),
        ("c", jan(5), 6, 0, 5, 1, 0.0, 23.2, 0.0),
        ("c", jan(19), 1, 1, 0, 0, 1.0, 0.0, None),
    ],
    quality.dq_count_spikes: [("c", midnight(10), 46, 15.0)],
}


@pytest.fixture(scope="module")
def firm(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("firm"), FIRM_TABLES)


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_rows(spark, firm, report):
    assert_rows(report(spark, firm), EXPECTED[report])


def test_asof_valuation_uses_prices_up_to_seven_days_old(spark, firm):
    valuation_df = portfolio.holdings_asof_valuation(spark, firm).filter(
        "holding_id IN ('H3', 'H7', 'H8')"
    )
    expected = [("H3", jan(9), 80.0), ("H7", jan(7), 450.0), ("H8", None, None)]
    assert_rows(
        valuation_df.select("holding_id", "price_source_date", "market_value_cad"),
        expected,
    )


def test_daily_aum_leaves_only_overflowing_positions_unvalued(spark, tmp_path):
    positions = [
        make_holding(1, "C1", "BIG", shares, "CAD", 1)
        for shares in (10**9, 2, 0, -(10**9))
    ]
    tables = {
        "raw_holdings": positions,
        "raw_prices": closes("BIG", [1e300]),
        "raw_fx_usdcad": [(str(jan(1)), "1.3")],
    }
    expected = [(jan(day), 4, 2, 2e300) for day in range(1, 9)]
    assert_rows(
        portfolio.daily_firm_aum(spark, write_tables(tmp_path, tables)), expected
    )


def test_return_is_counted_when_price_ratio_underflows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"raw_prices": closes("X", [1, 1, 1e300, 1e-300, 1, 1])}
    )
    volatility = 300 * math.log(10) * math.sqrt(6 / 4)
    expected = [("X", 5, 5, 0, volatility, -4 * volatility, 4 * volatility)]
    assert_rows(market.price_return_clipping(spark, data_dir), expected)


def test_price_jump_detection_requires_twenty_prior_returns(spark, tmp_path):
    stable = [math.exp(0.01 * (day % 2)) for day in range(21)]
    data_dir = write_tables(
        tmp_path,
        {
            "raw_prices": closes("X", [*stable, math.e])
            + closes("Y", [*stable[1:], math.e])
        },
    )
    z_score = 1 / (0.01 * math.sqrt(20 / 19))
    assert_rows(
        market.price_jump_outliers(spark, data_dir),
        [("X", jan(22), math.e, 1.0, 1.0, z_score)],
    )


def test_price_is_stale_after_five_equal_closes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"raw_prices": closes("X", [7, 7, 7, 7, "2.5", "2.50", "NaN", 2.5, 2.5, 2.5])},
    )
    assert_rows(
        market.stale_price_runs(spark, data_dir), [("X", jan(5), jan(10), 5, 2.5)]
    )


def test_price_gap_is_bounded_by_trading_calendar(spark, tmp_path):
    prices = [(day, "X", "1", "CAD") for day in ("0001-01-01", "9999-12-31")]
    data_dir = write_tables(
        tmp_path, {"raw_prices": prices, "raw_fx_usdcad": FIRM_TABLES["raw_fx_usdcad"]}
    )
    assert_rows(market.price_gap_runs(spark, data_dir), [("X", jan(5), jan(9), 4)])


def test_compound_returns_does_not_accumulate_rounding_error(spark, tmp_path):
    returns = [
        ("F", jan(day), change, 1.0, "CAD")
        for day, change in enumerate((0.004, math.nan, 0.004), 1)
    ]
    prices_df = market.compound_returns(
        spark, write_tables(tmp_path, {"fund_returns": returns + returns[:1]})
    )
    assert_rows(
        prices_df.select("price_date", "close_price"),
        [(jan(1), 1.0), (jan(2), 1.0), (jan(3), 1.01)],
    )


def test_reverted_fx_rate_counts_as_two_revisions(spark, tmp_path):
    bodies = [answer((str(jan(5)), rate)) for rate in ("1.3", "1.30", "1.4", 1.3)]
    bodies.append(
        json.dumps({"observations": [{"d": str(jan(6)), "FXEURCAD": {"v": "1.5"}}]})
    )
    payloads = [
        (index, midnight(10 + index), 200, body) for index, body in enumerate(bodies)
    ]
    data_dir = write_tables(tmp_path, {"fx_payloads": payloads})
    revisions = [
        (jan(5), 1, 2, 1, midnight(12), 1.3, 1.4),
        (jan(5), 2, 3, 1, midnight(13), 1.4, 1.3),
    ]
    assert_rows(market.fx_revisions(spark, data_dir), revisions)
    published = [("FXUSDCAD", 5, 1.3), ("FXEURCAD", 6, 1.5)]
    filled_rates = [
        (series, jan(day + age), rate, age > 0)
        for series, day, rate in published
        for age in range(8)
    ]
    assert_rows(market.fx_all_series_fill(spark, data_dir), filled_rates)


def test_unknown_severity_is_counted_but_does_not_fail_run(spark, tmp_path):
    ts = midnight(5)
    history = [
        result(ts, "fail", 1, "Critical"),
        result(ts, "fail", 1, "warning"),
        result(ts, "pass", 0),
    ]
    data_dir = write_tables(
        tmp_path, {"dq_history": [*history, result(ts, "error", None, run_id="s")]}
    )
    assert_rows(
        quality.dq_run_summary(spark, data_dir),
        [("r", ts, 3, 1, 0, 1, 1, False), ("s", ts, 1, 0, 1, 0, 0, True)],
    )

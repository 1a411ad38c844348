"""Position changes and valuations over time, including between statements and on non-trading days."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.functions.domain import FOREIGN_CURRENCY, HOME_CURRENCY, to_home_currency
from tallyward.functions.values import finite_or_null, is_finite, total
from tallyward.market.prices import filled_prices
from tallyward.operators.skew import lookup_join
from tallyward.operators.timeseries import explode_date_range, join_calendar
from tallyward.plans.core import build_fx_rate_lookup, with_market_values
from tallyward.sources.scratch import materialize
from tallyward.sources.scratch import materialize


def _statement_window() -> WindowSpec:
    """Return a per-client window. With one row per statement, even a pooled account has at most one row per date."""
    return Window.partitionBy("client_id").orderBy("as_of_date")


def value_at_latest_close(
    holdings: DataFrame, prices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Value each holding once at the latest close on or before its date, and include that price's source date.

    Forward-filling the prices turns the as-of join into an equi-join. They are materialized first because the
    planner cannot estimate their size after filling and might otherwise broadcast them.
    """
    closes = materialize(
        filled_prices(prices).select(
            "ticker",
            F.col("price_date").alias("as_of_date"),
            "close_price",
            F.col("source_date").alias("price_source_date"),
            F.col("is_carried_forward").alias("price_carried_forward"),
        )
    )
    with_prices = lookup_join(holdings, closes, ["ticker", "as_of_date"])
    return with_market_values(
        build_fx_rate_lookup(rates.distinct()).attach(with_prices, holdings)
    ).select(
        "holding_id",
        "ticker",
        "quantity",
        "currency",
        *closes.columns[1:],
        "usd_cad",
        "market_value_cad",
    )


def position_changes(holdings: DataFrame) -> DataFrame:
    """Return the positions opened, closed, increased or reduced since each client's previous statement.

    Each position is emitted twice: as the quantity for its own statement and as the previous quantity for the next.
    Aggregating these rows finds positions present in only one of the two statements without an outer join.
    """
    totals = (
        holdings.distinct()
        .groupBy("client_id", "as_of_date", "ticker")
        .agg(F.sum("quantity").alias("quantity"))
    )
    positions = materialize(totals).dropna()
    statements = positions.select("client_id", "as_of_date").distinct()
    adjacent_dates = statements.select(
        "client_id",
        "as_of_date",
        F.lag("as_of_date").over(_statement_window()).alias("before"),
        F.lead("as_of_date").over(_statement_window()).alias("after"),
    )

    def build_entry(
        date_col: str,
        previous_date_col: str,
        quantity: Column,
        previous_quantity: Column,
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("as_of_date"),
            F.col(previous_date_col).alias("previous_date"),
            previous_quantity.alias("previous_quantity"),
            quantity.alias("quantity"),
        )

    qty = F.col("quantity")
    zero = F.lit(0).cast("long")
    entries = F.array(
        build_entry("as_of_date", "before", qty, zero),
        build_entry("after", "as_of_date", zero, qty),
    )
    curr = F.col("quantity")
    prev = F.col("previous_quantity")
    kind = (
        F.when(prev == 0, "opened")
        .when(curr == 0, "closed")
        .when(curr > prev, "increased")
        .otherwise("reduced")
    )
    return (
        lookup_join(positions, adjacent_dates, ["client_id", "as_of_date"], "inner")
        .select("client_id", "ticker", F.inline(entries))
        .dropna(subset=["as_of_date", "previous_date"])
        .groupBy("client_id", "as_of_date", "ticker", "previous_date")
        .agg(F.sum(prev).alias("previous_quantity"), F.sum(curr).alias("quantity"))
        .filter(curr != prev)
        .withColumn("change_kind", kind)
    )


def daily_firm_value(
    holdings: DataFrame, prices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the firm's position count and market value for every date in the FX rate calendar.

    Each statement emits positive deltas on its own date and negative deltas on the client's next statement date.
    Running sums of the deltas give the firm's position per security, so only securities, not holdings, are
    exploded to daily rows. The sums use integers, so they accumulate no floating-point error.

    Quantities are summed in lots. A lot is one share, unless the price is so high that a position's value could
    overflow. In that case a lot is the whole position, so that each is checked for overflow individually.
    """
    calendar = rates.select(
        F.col("rate_date").alias("value_date"), "usd_cad"
    ).distinct()
    running_window = Window.partitionBy("ticker", "currency", "lot").orderBy("since")
    measures = ("positions", "counted", "lots")
    first_day, last_day = (
        calendar.agg(agg_func("value_date")).scalar() for agg_func in (F.min, F.max)
    )
    balances = _position_deltas(
        holdings, _overflowing_tickers(prices, calendar)
    ).select(
        "ticker",
        "currency",
        "lot",
        *[F.sum(name).over(running_window).alias(name) for name in measures],
        F.greatest("since", first_day).alias("first"),
        F.least(F.date_sub(F.lead("since").over(running_window), 1), last_day).alias(
            "last"
        ),
    )
    closes = filled_prices(prices).select(
        "ticker", F.col("price_date").alias("value_date"), "close_price"
    )
    lot_value = to_home_currency(
        F.col("lot") * F.col("close_price"), F.col("currency"), F.col("usd_cad")
    )
    exploded = explode_date_range(
        balances.filter(F.col("positions") > 0),
        F.col("first"),
        F.col("last"),
        "value_date",
    )
    # Force a sort-merge join: the planner underestimates the forward-filled prices and must not broadcast them.
    with_prices = exploded.join(closes.hint("merge"), ["ticker", "value_date"], "left")
    daily_totals = (
        join_calendar(with_prices, calendar, "value_date")
        .groupBy("value_date")
        .agg(
            F.sum("positions").alias("positions"),
            total(F.when(is_finite(lot_value), F.col("counted"))).alias(
                "valued_positions"
            ),
            total(F.when(is_finite(lot_value), F.col("lots") * lot_value)).alias(
                "aum_cad"
            ),
        )
    )
    return (
        calendar.select("value_date").join(daily_totals, "value_date", "left").fillna(0)
    )


def _overflowing_tickers(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the tickers whose value overflows to infinity at the maximum quantity, closing price and FX rate."""
    max_rate = calendar.agg(
        F.greatest(F.max(finite_or_null(F.abs("usd_cad"))), F.lit(1.0))
    ).first()[0]
    can_overflow = finite_or_null("close_price") * float(2**31) * max_rate == math.inf
    return materialize(
        prices.filter(can_overflow)
        .select("ticker", F.lit(True).alias("is_single"))
        .distinct()
    )


def _position_deltas(holdings: DataFrame, overflow_tickers: DataFrame) -> DataFrame:
    """Compute the firm's net change in row count, non-null quantity count and lots per security and date."""
    statements = holdings.select("client_id", "as_of_date").distinct()
    validity_periods = statements.withColumn(
        "until", F.lead("as_of_date").over(_statement_window())
    )
    deltas = F.array(
        F.struct(F.col("as_of_date").alias("since"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("since"), F.lit(-1).alias("sign")),
    )
    currency = F.when(
        F.col("currency").isin(HOME_CURRENCY, FOREIGN_CURRENCY), F.col("currency")
    )
    sign = F.col("sign").cast("long")
    lot_size = F.nvl2("is_single", "quantity", F.lit(1))
    lot_count = F.nvl2("is_single", F.lit(1), "quantity")
    with_validity = lookup_join(
        holdings, validity_periods, ["client_id", "as_of_date"], "inner"
    )
    return (
        lookup_join(with_validity, overflow_tickers, ["ticker"], keys_from=holdings)
        .select(
            "ticker",
            currency.alias("currency"),
            lot_size.alias("lot"),
            lot_count.alias("lots"),
            F.inline(deltas),
        )
        .dropna(subset="since")
        .groupBy("ticker", "currency", "lot", "since")
        .agg(
            F.sum(sign).alias("positions"),
            total(F.when(F.col("lots").isNotNull(), sign)).alias("counted"),
            total(sign * F.col("lots")).alias("lots"),
        )
    )

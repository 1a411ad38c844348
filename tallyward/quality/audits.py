"""Audits that report the root cause, financial impact or owner of check failures.

Holdings are aggregated before any join to avoid skew from hot keys.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.domain import FOREIGN_CURRENCY, HOME_CURRENCY, to_home_currency
from tallyward.functions.values import finite_or_null, is_finite, safe_ratio, total
from tallyward.operators.skew import lookup_join
from tallyward.operators.timeseries import join_calendar
from tallyward.quality.checks import standard_checks
from tallyward.sources.scratch import materialize

# Checks that advisors are responsible for.
ADVISOR_CLIENT_CHECKS = (
    "client_email_present",
    "client_postal_code_valid",
    "client_dob_not_future",
)
ADVISOR_HOLDING_CHECKS = (
    "holding_currency_consistent",
    "holding_quantity_positive",
    "holding_valued",
)


def reconcile_layers(holdings: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare staging and fact control totals per statement date. Extra fact rows indicate join fan-out."""

    def summarize(df: DataFrame, layer: str, *extra_aggs: Column) -> DataFrame:
        measures = F.count("*").alias(f"{layer}_rows"), total("quantity").alias(
            f"{layer}_quantity"
        )
        return df.groupBy("as_of_date").agg(*measures, *extra_aggs)

    valued_rows = F.count_if(is_finite("market_value_cad")).alias("valued_rows")
    combined = summarize(holdings, "staged").unionByName(
        summarize(fact, "fact", valued_rows), allowMissingColumns=True
    )
    measures = (
        "staged_rows",
        "fact_rows",
        "staged_quantity",
        "fact_quantity",
        "valued_rows",
    )
    is_balanced = (F.col("staged_rows") == F.col("fact_rows")) & (
        F.col("staged_quantity") == F.col("fact_quantity")
    )
    daily_totals = combined.groupBy("as_of_date").agg(
        *[total(name).alias(name) for name in measures]
    )
    return daily_totals.withColumn("balanced", is_balanced)


def orphan_exposure(fact: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute the value of orphaned holdings per missing client id and date, and their share of the daily total."""
    value = finite_or_null("market_value_cad")
    statements = fact.groupBy("client_id", "as_of_date").agg(
        F.count("*").alias("holdings"),
        F.count(value).alias("valued_holdings"),
        total(value).alias("value"),
    )
    known_clients = clients.select("client_id", F.lit(True).alias("owned"))
    is_orphan = F.col("owned").isNull()
    aggregated = materialize(
        statements.join(known_clients, "client_id", "left")
        # Aggregate non-orphaned holdings to one row per date to keep the materialized output small.
        .withColumns(
            {
                "orphan_client": is_orphan,
                "client_id": F.when(is_orphan, F.col("client_id")),
            }
        )
        .groupBy("as_of_date", "orphan_client", "client_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("holdings", "valued_holdings", "value")
            ]
        )
    )
    daily_totals = aggregated.groupBy("as_of_date").agg(
        F.sum("value").alias("day_value")
    )
    return lookup_join(
        aggregated.filter("orphan_client"), daily_totals, ["as_of_date"]
    ).select(
        "client_id",
        "as_of_date",
        "holdings",
        "valued_holdings",
        F.col("value").alias("orphan_value_cad"),
        safe_ratio(F.col("value"), F.col("day_value")).alias("share_of_day"),
    )


def currency_misstatement(fact: DataFrame) -> DataFrame:
    """Compute the CAD overstatement of holdings with a currency mismatch, per date and declared currency."""
    declared = F.col("currency")
    mismatched = fact.filter(
        F.col("currency_mismatch")
        & declared.isin(HOME_CURRENCY, FOREIGN_CURRENCY)
        & is_finite("market_value_local")
        & is_finite("usd_cad")
    )
    corrected = F.when(declared == HOME_CURRENCY, FOREIGN_CURRENCY).otherwise(
        HOME_CURRENCY
    )
    return (
        mismatched.groupBy("as_of_date", "currency")
        .agg(
            F.count("*").alias("holdings"),
            F.sum("market_value_cad").alias("stated_cad"),
            F.sum(
                to_home_currency(
                    F.col("market_value_local"), corrected, F.col("usd_cad")
                )
            ).alias("corrected_cad"),
        )
        .withColumn("overstated_cad", F.col("stated_cad") - F.col("corrected_cad"))
    )


def unvalued_causes(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Count holdings with a null CAD value by date and first matching cause."""
    row_error = (
        F.when(F.col("as_of_date").isNull(), "bad_date")
        .when(F.col("quantity").isNull(), "bad_quantity")
        .when(
            ~F.coalesce(
                F.col("currency").isin(HOME_CURRENCY, FOREIGN_CURRENCY), F.lit(False)
            ),
            "bad_currency",
        )
    )
    unvalued_counts = (
        fact.filter(F.col("market_value_cad").isNull())
        .groupBy(
            "as_of_date",
            "ticker",
            row_error.alias("own_fault"),
            F.col("close_price").isNull().alias("unpriced"),
        )
        .count()
    )
    known_tickers = prices.select("ticker", F.lit(True).alias("listed")).distinct()
    trading_days = prices.select(
        F.col("price_date").alias("as_of_date"), F.lit(True).alias("open")
    ).distinct()
    market_data_error = (
        F.when(F.col("listed").isNull(), "unknown_ticker")
        .when(F.col("open").isNull(), "market_closed")
        .when(F.col("unpriced"), "missing_price")
        .otherwise("missing_rate")
    )
    return (
        join_calendar(
            unvalued_counts.join(known_tickers, "ticker", "left"),
            trading_days,
            "as_of_date",
            "left",
        )
        .groupBy(
            "as_of_date", F.coalesce("own_fault", market_data_error).alias("cause")
        )
        .agg(
            F.sum("count").alias("holdings"),
            F.count_distinct("ticker").alias("tickers"),
        )
    )


def join_fanout(holdings: DataFrame, prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Find the tickers and dates where duplicate prices or rates cause join fan-out, using row counts per join key."""
    counts = (
        holdings.dropna(subset="as_of_date")
        .groupBy("ticker", "as_of_date")
        .agg(F.count("*").alias("holdings"))
    )
    price_counts = prices.groupBy(
        "ticker", F.col("price_date").alias("as_of_date")
    ).agg(
        F.count("*").alias("price_rows"),
        F.count_distinct(finite_or_null("close_price")).alias("distinct_closes"),
    )
    rate_counts = rates.groupBy(F.col("rate_date").alias("as_of_date")).agg(
        F.count("*").alias("rate_rows")
    )
    fanout_factor = F.greatest("price_rows", F.lit(1)) * F.greatest(
        "rate_rows", F.lit(1)
    )
    return (
        join_calendar(
            counts.join(price_counts, ["ticker", "as_of_date"], "left"),
            rate_counts,
            "as_of_date",
            "left",
        )
        .fillna(0)
        .filter(fanout_factor > 1)
        .select(
            "ticker",
            "as_of_date",
            "holdings",
            "price_rows",
            "rate_rows",
            "distinct_closes",
            (F.col("holdings") * (fanout_factor - 1)).alias("extra_fact_rows"),
        )
    )


def advisor_scorecard(
    fact: DataFrame, clients: DataFrame, advisors: DataFrame, today: date
) -> DataFrame:
    """Count the clients and holdings that fail a check for each advisor id referenced in ``clients``."""

    def fails_any(check_names: tuple[str, ...]) -> Column:
        return F.greatest(
            *[check.rule.fails(today) for check in standard_checks(*check_names)]
        )

    per_client = fact.groupBy("client_id").agg(
        F.count("*").alias("holdings"),
        F.count_if(fails_any(ADVISOR_HOLDING_CHECKS)).alias("failing_holdings"),
    )
    per_advisor = (
        clients.join(per_client, "client_id", "left")
        .groupBy("advisor_id")
        .agg(
            F.count("*").alias("clients"),
            F.count_if(fails_any(ADVISOR_CLIENT_CHECKS)).alias("failing_clients"),
            total("holdings").alias("holdings"),
            total("failing_holdings").alias("failing_holdings"),
        )
    )
    known_advisors = advisors.select(
        "advisor_id", F.lit(True).alias("known")
    ).distinct()
    failing = F.col("failing_clients") + F.col("failing_holdings")
    checked = F.col("clients") + F.col("holdings")
    return per_advisor.join(known_advisors, "advisor_id", "left").select(
        "advisor_id",
        F.col("known").isNotNull().alias("known_advisor"),
        *per_advisor.columns[1:],
        (failing / checked).alias("failure_rate"),
    )

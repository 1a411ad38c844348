"""Queries for individual transformation steps, showing input columns alongside the result.

Use them to debug a row's values without building a warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans import core, landing, staging
from tallyward.plans.models import LazyModels
from tallyward.sources import feed
from tallyward.sources.inputs import read_documents, read_input


def clients_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client records after trimming, case normalisation and date parsing."""
    return staging.typed_clients(read_input(spark, data_dir, "raw_clients"))


def holdings_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings after trimming and lenient parsing."""
    return staging.typed_holdings(read_input(spark, data_dir, "raw_holdings"))


def fx_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable rate observations from the snapshot and the stored feed payloads."""
    snapshot = staging.typed_rates(read_input(spark, data_dir, "raw_fx_usdcad"))
    feed_rates = feed.flatten_with_dates(read_documents(spark, data_dir, "fx_payloads"))
    return snapshot.unionByName(feed_rates.select(*snapshot.columns))


def series_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed observations sorted by date, as they are written to a rate file."""
    observations = feed.flatten(read_documents(spark, data_dir, "fx_payloads"))
    return landing.sort_by_date(observations.select("rate_date", "usd_cad"))


def postal_code_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each client record's postal code is valid."""
    return LazyModels(spark, data_dir).clean_clients.select(
        "client_id", "postal_code", "postal_code_valid"
    )


def dedupe_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client record's deduplication rank with the main sort columns."""
    ranked = LazyModels(spark, data_dir).stg_clients
    return ranked.select(
        "client_id", "email", "postal_code_valid", "first_name", "dedupe_rank"
    )


def expected_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holding's expected currency, derived from its ticker."""
    return LazyModels(spark, data_dir).stg_holdings.select(
        "holding_id", "ticker", "expected_currency"
    )


def currency_mismatch_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holdings whose declared currency differs from the ticker's expected currency."""
    holdings = LazyModels(spark, data_dir).stg_holdings
    return holdings.select(
        "holding_id", "currency", "expected_currency", "currency_mismatch"
    )


def negative_quantity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holdings with a negative quantity."""
    return LazyModels(spark, data_dir).stg_holdings.select(
        "holding_id", "quantity", "negative_quantity"
    )


def holding_fx_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each holding to the FX rate for its statement date."""
    models = LazyModels(spark, data_dir)
    with_rates = core.build_fx_rate_lookup(models.stg_fx).attach(models.stg_holdings)
    return with_rates.select(
        "holding_id", "as_of_date", "usd_cad", "fx_carried_forward"
    )


def holding_price_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each holding to the closing price for its statement date."""
    models = LazyModels(spark, data_dir)
    with_prices = core.build_close_price_lookup(models.stg_prices).attach(
        models.stg_holdings
    )
    return with_prices.select("holding_id", "ticker", "as_of_date", "close_price")


def holding_orphan_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holdings whose client is missing from the client dimension."""
    models = LazyModels(spark, data_dir)
    return core.with_orphan_flag(models.stg_holdings, models.dim_client).select(
        "holding_id", "client_id", "orphan_client"
    )


def market_value_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's market value in its local currency."""
    valued = LazyModels(spark, data_dir).valued_holdings
    return valued.select("holding_id", "quantity", "close_price", "market_value_local")


def market_value_cad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's market value in CAD."""
    valued = LazyModels(spark, data_dir).valued_holdings
    return valued.select(
        "holding_id", "currency", "market_value_local", "usd_cad", "market_value_cad"
    )

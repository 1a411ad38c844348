"""Predefined asset and position reports that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans.models import LazyModels
from tallyward.portfolio import assets, positions
from tallyward.sources.inputs import DEFAULT_TODAY
from tallyward.sources.warehouse import Warehouse


def lazy_client_aum(models: LazyModels) -> DataFrame:
    return assets.client_aum(models.valued_holdings, models.dim_client)


def client_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute assets under management (AUM) per client and statement date, and store the result as a mart."""
    return Warehouse.scratch(spark).replace(
        assets.CLIENT_AUM, lazy_client_aum(LazyModels(spark, data_dir))
    )


def branch_aum_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current AUM to advisor, branch and firm level."""
    models = LazyModels(spark, data_dir)
    return assets.branch_rollup(lazy_client_aum(models), models.dim_advisor)


def top_clients_per_advisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advisor's five largest clients and their share of that advisor's AUM."""
    return assets.top_clients(lazy_client_aum(LazyModels(spark, data_dir)))


def aum_by_province_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client counts and current AUM by province and age band."""
    models = LazyModels(spark, data_dir)
    return assets.by_province_and_age(
        lazy_client_aum(models), models.dim_client, DEFAULT_TODAY
    )


def ticker_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firm's exposure per ticker and statement date."""
    return assets.ticker_exposure(LazyModels(spark, data_dir).valued_holdings)


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct clients holding each ticker, per month and overall."""
    return assets.estimated_holders(LazyModels(spark, data_dir).stg_holdings)


def holdings_asof_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value holdings at the latest known close, so weekend statements use a price flagged as carried forward."""
    models = LazyModels(spark, data_dir)
    return positions.value_at_latest_close(
        models.stg_holdings, models.stg_prices, models.stg_fx
    )


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions opened, closed, increased or reduced between each client's statements."""
    return positions.position_changes(LazyModels(spark, data_dir).stg_holdings)


def daily_firm_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return firm-wide AUM marked to market on every calendar day."""
    models = LazyModels(spark, data_dir)
    return positions.daily_firm_value(
        models.stg_holdings, models.stg_prices, models.stg_fx
    )

"""Built-in streaming queries that run on a directory of input tables.

Each query processes all available files into a scratch warehouse and returns its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans.models import DIM_CLIENT, STG_FX, STG_PRICES, LazyModels
from tallyward.session import run_in_parallel
from tallyward.sources.inputs import stream_input
from tallyward.sources.warehouse import BATCH_ID, Warehouse
from tallyward.streaming import clients, holdings, rates
from tallyward.streaming.sink import run_available_now


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records from delivered holdings files, skipping duplicate files."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        holdings.land_files(stream_input(spark, data_dir, "csv_files"), warehouse)
    )
    return warehouse.read(holdings.DELIVERED_HOLDINGS_TABLE).drop("file_id", BATCH_ID)


def stream_holding_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, flag and value incoming holdings using static rate, price and client lookup tables."""
    models = LazyModels(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lookups = {
        STG_FX: models.stg_fx,
        STG_PRICES: models.stg_prices,
        DIM_CLIENT: models.dim_client.select("client_id"),
    }
    materialized_lookups = run_in_parallel(
        spark, lambda name: warehouse.replace(name, lookups[name]), lookups
    )
    run_available_now(
        holdings.value_holdings(
            stream_input(spark, data_dir, "raw_holdings"),
            warehouse,
            *materialized_lookups,
        )
    )
    return warehouse.read(holdings.STREAMED_FACT_TABLE).drop(BATCH_ID)


def stream_holding_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of critical defects in incoming holdings per statement date."""
    warehouse = Warehouse.scratch(spark)
    client_ids = warehouse.replace(
        DIM_CLIENT, LazyModels(spark, data_dir).dim_client.select("client_id")
    )
    run_available_now(
        holdings.count_flags(
            stream_input(spark, data_dir, "raw_holdings"), warehouse, client_ids
        )
    )
    return warehouse.read(holdings.FLAG_COUNTS_TABLE)


def stream_duplicate_holding_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holding IDs received more than once, either as exact duplicates or as conflicting versions."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        holdings.track_repeated_ids(
            stream_input(spark, data_dir, "raw_holdings"), warehouse
        )
    )
    return warehouse.read(holdings.DUPLICATE_IDS_TABLE)


def stream_client_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client dimension, replacing an existing record only when an incoming record ranks higher."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        clients.maintain_clients(
            stream_input(spark, data_dir, "raw_clients"), warehouse
        )
    )
    return warehouse.read(clients.STREAMED_CLIENTS_TABLE)


def stream_fx_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily USD/CAD series from incoming payloads, applying revisions and late-arriving rates."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        rates.maintain_rates(stream_input(spark, data_dir, "fx_payloads"), warehouse)
    )
    return warehouse.read(rates.LATEST_RATES_TABLE)


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than four days between usable payloads from the rate feed."""
    warehouse = Warehouse.scratch(spark)
    run_available_now(
        rates.watch_outages(stream_input(spark, data_dir, "fx_payloads"), warehouse)
    )
    return warehouse.read(rates.OUTAGES_TABLE)

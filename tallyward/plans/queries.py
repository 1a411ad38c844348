"""Predefined jobs that build and update the warehouse from a directory of input tables.

Each job writes its tables to a scratch warehouse and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.values import nulls_last
from tallyward.operators.ordering import assign_ids
from tallyward.operators.sampling import sample_exact
from tallyward.plans import increments, landing, models, upserts
from tallyward.plans.models import LazyModels
from tallyward.plans.restatement import restate_from_feed
from tallyward.plans.sql_models import EXAMPLE_MODELS, run_sql_models
from tallyward.sources.files import read_csv
from tallyward.sources.inputs import DEFAULT_RUN_TS, read_documents, read_input
from tallyward.sources.scratch import create_scratch_dir
from tallyward.sources.warehouse import Warehouse, describe_tables

# Sort order for assigning new holding ids.
HOLDING_ORDER = (
    "client_id",
    "as_of_date",
    "ticker",
    "holding_id",
    "quantity",
    "book_value",
    "currency",
)


def stg_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all client records, cleaned and ranked by record quality within each client id."""
    return _stored(spark, data_dir, models.STG_CLIENTS)


def stg_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all holdings, typed and flagged for currency mismatches and negative quantities."""
    return _stored(spark, data_dir, models.STG_HOLDINGS)


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all closing prices, typed and normalized."""
    return _stored(spark, data_dir, models.STG_PRICES)


def stg_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily USD/CAD series with gaps forward filled and flagged."""
    return _stored(spark, data_dir, models.STG_FX)


def dim_advisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advisor dimension."""
    return _stored(spark, data_dir, models.DIM_ADVISOR)


def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client dimension: the top-ranked record for each client id."""
    return _stored(spark, data_dir, models.DIM_CLIENT)


def fct_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all holdings valued in local currency and CAD, including those with data quality issues."""
    return _stored(spark, data_dir, models.FCT_HOLDING)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven models in dependency order and return their table statistics."""
    warehouse = models.build(Warehouse.scratch(spark, data_dir))
    return describe_tables(warehouse, models.MODEL_NAMES).drop("total_chars")


def run_custom_models(
    spark: SparkSession, data_dir: str, models_dir: str = EXAMPLE_MODELS
) -> DataFrame:
    """Build the SQL models in ``models_dir`` on top of the standard ones and return their table statistics."""
    warehouse = models.build(Warehouse.scratch(spark, data_dir))
    return describe_tables(warehouse, run_sql_models(warehouse, models_dir)).drop(
        "total_chars"
    )


def extract_fx_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the rate file from the feed, falling back to the cached snapshot, and return its rows."""
    payloads, cached_rates = (
        read_input(spark, data_dir, table) for table in ("fx_payloads", "raw_fx_usdcad")
    )
    rate_file = landing.refresh_rate_file(
        payloads, create_scratch_dir(spark, "rates"), cached_rates
    )
    rates = landing.to_rate_file_rows(read_csv(spark, rate_file.path))
    # The rates come from one payload row or one daily series, so they are small enough for an unpartitioned window.
    return rates.select(
        F.row_number()
        .over(Window.orderBy(*nulls_last(rates.columns)))
        .cast("long")
        .alias("line_no"),
        *rates.columns,
        F.lit(rate_file.payload_id).cast("long").alias("payload_id"),
        F.lit(rate_file.from_cache).alias("from_cache"),
    )


def dim_client_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered files into the client dimension and return it with each row's change type."""
    lazy_models = LazyModels(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(models.DIM_CLIENT, lazy_models.dim_client)
    return upserts.upsert_clients(
        warehouse, read_documents(spark, data_dir, "csv_files")
    )


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prior months' deliveries, then all deliveries, and return the fact table with each row's change type."""
    warehouse = models.build(
        increments.writable_copy(Warehouse.scratch(spark, data_dir))
    )
    files = read_documents(spark, data_dir, "csv_files")
    month_start = DEFAULT_RUN_TS.replace(day=1, hour=0)
    return increments.trace_loads(
        warehouse, [files.filter(F.col("exported_at") < month_start), files]
    )


def fx_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feed payloads into the rate table and return it with each date's change type."""
    lazy_models = LazyModels(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(upserts.FX_RATES, upserts.published_rates(lazy_models.stg_fx))
    return upserts.upsert_rates(
        warehouse, read_documents(spark, data_dir, "fx_payloads")
    )


def fact_fx_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the stored fact table with the feed's revised rates and return a summary for each affected date."""
    warehouse = models.build(Warehouse.scratch(spark, data_dir), partition_fact=True)
    return restate_from_feed(warehouse, read_documents(spark, data_dir, "fx_payloads"))


def sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids starting at ``H000001`` to all raw holdings, independent of input order."""
    return assign_ids(
        read_input(spark, data_dir, "raw_holdings"),
        nulls_last(HOLDING_ORDER),
        "new_holding_id",
        "H",
        6,
    )


def sample_exact_k(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Return a deterministic audit sample of exactly ``k`` raw holdings."""
    holdings = read_input(spark, data_dir, "raw_holdings")
    return sample_exact(
        holdings, "holding_id", k, label="sample", ties=holdings.columns
    )


def _stored(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    return Warehouse.scratch(spark).replace(
        model_name, LazyModels(spark, data_dir).read(model_name)
    )

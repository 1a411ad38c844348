"""Idempotent upserts of incremental deliveries into warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.plans.core import CLIENT_COLUMNS, deduplicate_clients
from tallyward.plans.models import DIM_CLIENT
from tallyward.plans.staging import clean_clients
from tallyward.sources import feed
from tallyward.sources.deliveries import (
    CLIENT_REJECTS,
    accepted_records,
    filter_files_by_table,
    rejected_records,
)
from tallyward.sources.inputs import RAW_COLUMNS
from tallyward.sources.scratch import materialize
from tallyward.sources.warehouse import Warehouse

FX_RATES = "core.fx_rates"

UNCHANGED = "unchanged"


def merge_clients(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge cleaned ``incoming`` records into the client dimension, resolving conflicts by record quality alone.

    Only incoming ids are re-ranked. They are materialized first so that Spark has size statistics
    and a small batch does not shuffle the dimension.
    """
    updates = materialize(deduplicate_clients(incoming))
    incoming_ids = updates.select(F.col("client_id").alias("delivered_id"))
    join_condition = F.col("client_id").eqNullSafe(F.col("delivered_id"))
    unmatched = existing.join(incoming_ids, join_condition, "left_anti").withColumn(
        "merge_action", F.lit(UNCHANGED)
    )

    record = F.struct(*CLIENT_COLUMNS[1:])
    matched = existing.join(incoming_ids, join_condition, "left_semi").withColumn(
        "_stored", record
    )
    deduplicated = deduplicate_clients(
        matched.unionByName(updates, allowMissingColumns=True),
        F.any_value("_stored", ignoreNulls=True).alias("_stored"),
    )
    action = _merge_action(F.col("_stored").isNull(), F.col("_stored") != record)
    return deduplicated.select(*CLIENT_COLUMNS, action).unionByName(unmatched)


def merge_rates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new and revised ``incoming`` rates into the rate table. Both inputs must have one row per date."""
    previous_rates = existing.select(
        "rate_date", F.col("usd_cad").alias("previous_usd_cad")
    )
    merged = previous_rates.join(
        incoming.select("rate_date", "usd_cad"), "rate_date", "full"
    )
    previous = F.col("previous_usd_cad")
    action = _merge_action(previous.isNull(), F.col("usd_cad") != previous)
    return merged.select(
        "rate_date", F.coalesce("usd_cad", previous).alias("usd_cad"), previous, action
    )


def published_rates(stg_fx: DataFrame) -> DataFrame:
    """Return one row per date with a published rate, excluding forward-filled dates."""
    return (
        stg_fx.filter(~F.col("is_carried_forward"))
        .select("rate_date", "usd_cad")
        .distinct()
    )


def upsert_clients(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert delivered client files into the client dimension and quarantine unparseable records."""
    deliveries = filter_files_by_table(files, "clients")
    warehouse.replace(CLIENT_REJECTS, rejected_records(deliveries))
    incoming = clean_clients(accepted_records(deliveries, RAW_COLUMNS["clients"]))
    return _upsert(
        warehouse,
        DIM_CLIENT,
        CLIENT_COLUMNS,
        lambda existing: merge_clients(existing, incoming),
    )


def upsert_rates(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Upsert all feed payloads into the rate table, keeping the latest observation for each date."""
    incoming = feed.get_latest_daily_rates(feed.flatten_with_dates(payloads))
    return _upsert(
        warehouse,
        FX_RATES,
        ("rate_date", "usd_cad"),
        lambda existing: merge_rates(existing, incoming),
    )


def _merge_action(is_new: Column, is_changed: Column) -> Column:
    return (
        F.when(is_new, "inserted")
        .when(is_changed, "updated")
        .otherwise(UNCHANGED)
        .alias("merge_action")
    )


def _upsert(
    warehouse: Warehouse,
    table: str,
    columns: tuple[str, ...],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``merge`` to a table. Write the rows with their ``merge_action`` to an audit table and return them."""
    merged = warehouse.replace(f"{table}_last_merge", merge(warehouse.read(table)))
    if not merged.filter(F.col("merge_action") != UNCHANGED).isEmpty():
        warehouse.replace(table, merged.select(*columns))
    return merged

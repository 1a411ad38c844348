"""Restatement of the fact table after exchange rate revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.values import finite_or_null, is_in_dates, total
from tallyward.operators.timeseries import join_calendar
from tallyward.plans.core import fct_holding
from tallyward.plans.models import (
    DIM_CLIENT,
    FCT_HOLDING,
    STG_FX,
    STG_HOLDINGS,
    STG_PRICES,
)
from tallyward.plans.staging import daily_rates
from tallyward.plans.upserts import FX_RATES, published_rates, upsert_rates
from tallyward.sources.scratch import materialize
from tallyward.sources.warehouse import Warehouse


def changed_days(old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Return the dates on which two daily rate series differ in row count, rate or carried-forward flag."""
    signed_rows = old_rates.withColumn("sign", F.lit(-1)).unionByName(
        new_rates.withColumn("sign", F.lit(1))
    )
    net_counts = signed_rows.groupBy(*old_rates.columns).agg(
        F.sum("sign").alias("balance")
    )
    return net_counts.filter(F.col("balance") != 0).select("rate_date").distinct()


def restate_fact(warehouse: Warehouse, observations: DataFrame) -> DataFrame:
    """Rebuild the partitions affected by new rate ``observations`` and return before/after row counts and values.

    The fact table must be partitioned by date; other partitions are neither read nor written. The rate
    series is replaced last, so a failed restatement can be completed by rerunning it.
    """
    if warehouse.partition_column(FCT_HOLDING) != "as_of_date":
        raise ValueError(
            f"{FCT_HOLDING} must be built with partition_fact before it can be restated"
        )
    rates = materialize(daily_rates(observations))
    holdings = warehouse.read(STG_HOLDINGS)
    changed_dates = changed_days(warehouse.read(STG_FX), rates).toDF("as_of_date")
    statement_dates = join_calendar(
        holdings.select("as_of_date"), changed_dates, "as_of_date", "left_semi"
    ).distinct()
    # Safe to collect: at most one row per date. Literal dates enable partition pruning on the fact table.
    affected_dates = [row.as_of_date for row in statement_dates.collect()]
    is_affected = is_in_dates("as_of_date", affected_dates)

    fact = warehouse.read(FCT_HOLDING)
    totals_before = materialize(_day_totals(fact.filter(is_affected), "before"))
    if affected_dates:
        prices = warehouse.read(STG_PRICES).filter(
            is_in_dates("price_date", affected_dates)
        )
        restated = fct_holding(
            holdings.filter(is_affected), rates, prices, warehouse.read(DIM_CLIENT)
        )
        fact = warehouse.replace_partitions(FCT_HOLDING, restated)
    warehouse.replace(STG_FX, rates)
    totals_after = _day_totals(fact.filter(is_affected), "after")
    return totals_before.join(totals_after, "as_of_date").select(
        "as_of_date", "rows_before", "rows_after", "value_before_cad", "value_after_cad"
    )


def restate_from_feed(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Upsert the feed payloads into the currently staged rates and restate the fact table with the result."""
    warehouse.replace(FX_RATES, published_rates(warehouse.read(STG_FX)))
    upsert_rates(warehouse, payloads)
    return restate_fact(warehouse, warehouse.read(FX_RATES))


def _day_totals(fact: DataFrame, label: str) -> DataFrame:
    return fact.groupBy("as_of_date").agg(
        F.count("*").alias(f"rows_{label}"),
        total(finite_or_null("market_value_cad")).alias(f"value_{label}_cad"),
    )

"""Assets under management (AUM) by client, advisor, branch, region and security.

Holdings are pre-aggregated by client and statement date before any join, so a pooled account is one row per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.domain import FOREIGN_CURRENCY, null_if_placeholder_birth_date
from tallyward.functions.text import null_if_empty
from tallyward.functions.values import finite_or_null, is_finite, safe_ratio, total
from tallyward.operators.skew import lookup_join
from tallyward.sources.scratch import materialize

CLIENT_AUM = "marts.client_aum"

# Exclusive upper age bound of each band.
AGE_BANDS = {"under_18": 18, "18_to_39": 40, "40_to_64": 65}
OLDEST_BAND = "65_plus"

# HyperLogLog sketches with 2^13 registers have a typical error of about 1%.
SKETCH_PRECISION = 13


def client_aum(fact: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute AUM per known client and statement date, with subtotals for USD and flagged holdings."""
    value = finite_or_null("market_value_cad")
    is_flagged = F.col("currency_mismatch") | F.col("negative_quantity")
    statements = fact.groupBy("client_id", "as_of_date").agg(
        F.count("as_of_date").alias("holdings"),
        (F.count("*") - F.count(value)).alias("unvalued_holdings"),
        total(value).alias("aum_cad"),
        total(F.when(F.col("currency") == FOREIGN_CURRENCY, value)).alias(
            "usd_aum_cad"
        ),
        total(F.when(is_flagged, value)).alias("flagged_aum_cad"),
    )
    is_latest = F.col("as_of_date") == F.max("as_of_date").over(
        Window.partitionBy("client_id")
    )
    return (
        # Drop null dates via the count: a date predicate would be pushed down to every scan and re-parse each date.
        statements.filter(F.col("holdings") > 0)
        .join(clients.select("client_id", "advisor_id"), "client_id")
        .select(
            "client_id",
            "as_of_date",
            "advisor_id",
            *statements.columns[2:],
            is_latest.alias("is_latest"),
        )
    )


def branch_rollup(aum: DataFrame, advisors: DataFrame) -> DataFrame:
    """Roll up current AUM to advisor, branch and firm level. Each advisor is counted under only one branch."""
    measures = ("clients", "holdings", "aum_cad")
    per_advisor = (
        aum.filter("is_latest")
        .groupBy("advisor_id")
        .agg(
            F.count("*").alias("clients"),
            F.sum("holdings").alias("holdings"),
            F.sum("aum_cad").alias("aum_cad"),
        )
    )
    branches = advisors.groupBy("advisor_id").agg(
        F.min(null_if_empty("branch")).alias("branch")
    )
    level = F.get(
        F.lit(["advisor", "branch", None, "firm"]), F.grouping_id().cast("int")
    )
    rolled_up = (
        per_advisor.join(branches, "advisor_id", "left")
        .rollup("branch", "advisor_id")
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in measures])
    )
    # A rollup of empty input has no grand total, so add a row to guarantee a firm-level result.
    firm_row = aum.sparkSession.range(0, 1, 1, 1).select(F.lit("firm").alias("level"))
    return (
        rolled_up.unionByName(firm_row, allowMissingColumns=True)
        .groupBy("level", "branch", "advisor_id")
        .agg(*[total(name).alias(name) for name in measures])
    )


def top_clients(aum: DataFrame, count: int = 5) -> DataFrame:
    """Return each advisor's top ``count`` clients by AUM, with their share of that advisor's total."""
    rounded_aum = F.round("aum_cad", 2)
    invested = materialize(
        aum.filter(
            F.col("is_latest") & F.col("advisor_id").isNotNull() & (rounded_aum > 0)
        ).select("advisor_id", "client_id", "as_of_date", "aum_cad")
    )
    # The rank filter enables window group limit pushdown, so each task shuffles only its top clients per advisor.
    rank = F.row_number().over(
        Window.partitionBy("advisor_id").orderBy(rounded_aum.desc(), "client_id")
    )
    top_ranked = invested.withColumn("client_rank", rank).filter(
        F.col("client_rank") <= count
    )
    advisor_totals = invested.groupBy("advisor_id").agg(F.sum("aum_cad").alias("book"))
    return top_ranked.join(advisor_totals, "advisor_id").select(
        "advisor_id",
        "client_rank",
        "client_id",
        "as_of_date",
        "aum_cad",
        safe_ratio(F.col("aum_cad"), F.col("book")).alias("advisor_share"),
    )


def age_band(birth_date: Column, today: date) -> Column:
    """Return the age band by completed years as of ``today``. Placeholder and future birth dates are ``unknown``."""
    dob = null_if_placeholder_birth_date(birth_date)
    is_before_birthday = (
        F.month(dob) * 100 + F.dayofmonth(dob) > today.month * 100 + today.day
    )
    age = today.year - F.year(dob) - is_before_birthday.cast("int")
    band = F.when(dob.isNull() | (dob > F.lit(today)), "unknown")
    for name, upper_bound in AGE_BANDS.items():
        band = band.when(age < upper_bound, name)
    return band.otherwise(OLDEST_BAND)


def by_province_and_age(aum: DataFrame, clients: DataFrame, today: date) -> DataFrame:
    """Aggregate client counts and current AUM by province and age band, including clients without holdings."""
    current_aum = aum.filter("is_latest").select("client_id", "aum_cad")
    return (
        clients.dropna(subset="client_id")
        .join(current_aum, "client_id", "left")
        .groupBy(
            null_if_empty(F.upper("province")).alias("province"),
            age_band(F.col("date_of_birth"), today).alias("age_band"),
        )
        .agg(
            F.count("*").alias("clients"),
            F.count("aum_cad").alias("invested_clients"),
            total("aum_cad").alias("aum_cad"),
        )
    )


def ticker_exposure(fact: DataFrame) -> DataFrame:
    """Compute firm exposure per ticker and date, with its largest holder's value and its share of the daily total."""
    per_holder = (
        fact.filter(is_finite("market_value_cad"))
        .groupBy("as_of_date", "ticker", "client_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("market_value_cad").alias("value"),
        )
    )
    exposures = materialize(
        per_holder.groupBy("as_of_date", "ticker").agg(
            F.count("client_id").alias("holders"),
            F.sum("quantity").alias("net_quantity"),
            F.sum("value").alias("value_cad"),
            F.max(F.when(F.col("client_id").isNotNull(), F.col("value"))).alias(
                "largest_holder_cad"
            ),
        )
    )
    daily_totals = exposures.groupBy("as_of_date").agg(
        F.sum("value_cad").alias("day_value")
    )
    weight = safe_ratio(F.col("value_cad"), F.col("day_value"))
    return lookup_join(exposures, daily_totals, ["as_of_date"]).select(
        *exposures.columns, weight.alias("day_weight")
    )


def estimated_holders(holdings: DataFrame) -> DataFrame:
    """Estimate the distinct clients holding each ticker, per month and overall (null ``month_start``).

    The overall estimate merges the monthly HyperLogLog sketches, so holdings are scanned once and never shuffled.
    """
    # Hash the ids first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = F.hll_sketch_agg(F.xxhash64("client_id"), SKETCH_PRECISION)
    monthly = (
        holdings.dropna(subset=["ticker", "client_id", "as_of_date"])
        .groupBy("ticker", F.trunc("as_of_date", "month").alias("month_start"))
        .agg(F.count("*").alias("holdings"), sketch.alias("sketch"))
    )
    return monthly.groupingSets(
        [["ticker", "month_start"], ["ticker"]], "ticker", "month_start"
    ).agg(
        F.sum("holdings").alias("holdings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_holders"),
    )

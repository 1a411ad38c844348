"""Queries that return failing keys for the standard checks, by group or individually, from an input directory."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans.models import UnrankedModels
from tallyward.quality.checks import standard_checks
from tallyward.quality.runner import find_failures
from tallyward.sources.inputs import DEFAULT_TODAY
from tallyward.sources.scratch import materialize

CLIENT_CHECKS = (
    "client_id_unique",
    "client_email_present",
    "client_postal_code_valid",
    "client_dob_not_future",
    "client_advisor_fk",
    "client_row_count_plausible",
)
HOLDING_CHECKS = (
    "holding_client_fk",
    "holding_currency_consistent",
    "holding_quantity_positive",
    "holding_valued",
    "price_present_for_holdings",
    "holding_id_unique",
)
RATE_CHECKS = ("fx_rate_fresh", "fx_rate_plausible")


class _MaterializedModels(UnrankedModels):
    """Models with the required columns materialized, to avoid recomputation when checks scan them repeatedly."""

    @cached_property
    def dim_client(self) -> DataFrame:
        return materialize(
            super().dim_client.drop(
                "first_name", "last_name", "postal_code", "province"
            )
        )

    @cached_property
    def fct_holding(self) -> DataFrame:
        flag_columns = ("orphan_client", "currency_mismatch", "negative_quantity")
        fact_df = UnrankedModels(self.spark, self.data_dir).fct_holding
        return materialize(
            fact_df.select(
                "holding_id", *flag_columns, "close_price", "market_value_cad"
            )
        )


def client_check_failures(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_TODAY,
    client_rows: tuple[int, int] | None = None,
) -> DataFrame:
    """Return all client check failures. ``client_rows`` overrides the client row count bounds."""
    return find_failures(
        _MaterializedModels(spark, data_dir),
        standard_checks(*CLIENT_CHECKS, client_rows=client_rows),
        today,
    )


def holding_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all holding check failures."""
    return find_failures(
        _MaterializedModels(spark, data_dir),
        standard_checks(*HOLDING_CHECKS),
        DEFAULT_TODAY,
    )


def fx_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all FX rate check failures."""
    return _standard_check_failures(spark, data_dir, *RATE_CHECKS)


def client_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate client IDs."""
    return _standard_check_failures(spark, data_dir, "client_id_unique")


def client_email_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients with no email address."""
    return _standard_check_failures(spark, data_dir, "client_email_present")


def client_postal_code_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients whose postal code is missing or malformed."""
    return _standard_check_failures(spark, data_dir, "client_postal_code_valid")


def client_dob_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients whose date of birth is in the future."""
    return _standard_check_failures(spark, data_dir, "client_dob_not_future")


def client_advisor_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients whose advisor is missing or unknown."""
    return _standard_check_failures(spark, data_dir, "client_advisor_fk")


def client_row_count_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row if the client row count is out of bounds."""
    return _standard_check_failures(spark, data_dir, "client_row_count_plausible")


def holding_client_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings with no matching client."""
    return _standard_check_failures(spark, data_dir, "holding_client_fk")


def holding_currency_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings whose currency is inconsistent with their ticker."""
    return _standard_check_failures(spark, data_dir, "holding_currency_consistent")


def holding_quantity_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings with a negative quantity."""
    return _standard_check_failures(spark, data_dir, "holding_quantity_positive")


def holding_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings with no market value in CAD."""
    return _standard_check_failures(spark, data_dir, "holding_valued")


def price_present_for_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings with no closing price on their statement date."""
    return _standard_check_failures(spark, data_dir, "price_present_for_holdings")


def holding_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate holding IDs in the fact table."""
    return _standard_check_failures(spark, data_dir, "holding_id_unique")


def fx_rate_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings dated too long after the last published FX rate."""
    return _standard_check_failures(spark, data_dir, "fx_rate_fresh")


def fx_rate_plausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates whose FX rate is out of range."""
    return _standard_check_failures(spark, data_dir, "fx_rate_plausible")


def _standard_check_failures(
    spark: SparkSession, data_dir: str, *check_names: str
) -> DataFrame:
    return find_failures(
        UnrankedModels(spark, data_dir), standard_checks(*check_names), DEFAULT_TODAY
    )

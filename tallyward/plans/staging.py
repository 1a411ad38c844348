"""Staging models: typed, cleaned and flagged copies of the raw tables.

Invalid rows are flagged rather than dropped so that quality checks can count them. Filtering is left to the core layer.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.domain import (
    is_currency_mismatch,
    is_negative,
    is_valid_postal_code,
    listing_currency,
)
from tallyward.functions.parsing import parse_date, parse_integer, parse_number
from tallyward.functions.text import as_code, as_email, trimmed
from tallyward.functions.values import nulls_last
from tallyward.operators.ordering import with_row_number
from tallyward.operators.reshape import repeat_rows
from tallyward.operators.sieve import BloomFilter
from tallyward.operators.sizes import fits_broadcast
from tallyward.operators.timeseries import HORIZON_DAYS, fill_daily
from tallyward.sources.scratch import materialize

ColumnParser = Callable[[str], Column]

# Cleaning or parsing function for each column, by raw table.
COLUMN_PARSERS: Mapping[str, Mapping[str, ColumnParser]] = {
    "raw_clients": {
        "client_id": trimmed,
        "first_name": trimmed,
        "last_name": trimmed,
        "email": as_email,
        "postal_code": as_code,
        "province": trimmed,
        "date_of_birth": parse_date,
        "advisor_id": trimmed,
    },
    "raw_holdings": {
        "holding_id": trimmed,
        "client_id": trimmed,
        "ticker": as_code,
        "quantity": parse_integer,
        "book_value": parse_number,
        "currency": as_code,
        "as_of_date": parse_date,
    },
    "raw_prices": {
        "price_date": parse_date,
        "ticker": as_code,
        "close_price": parse_number,
        "currency": as_code,
    },
    "raw_fx_usdcad": {"rate_date": parse_date, "usd_cad": parse_number},
}

# Non-key client columns, in tie-break order for deduplication.
CLIENT_DETAILS = (
    "first_name",
    "last_name",
    "email",
    "postal_code",
    "province",
    "date_of_birth",
    "advisor_id",
)


def typed_clients(raw: DataFrame) -> DataFrame:
    """Trim all text, normalise email and postal code, and parse the birth date. Names keep their case."""
    return raw.select(*_typed_columns("raw_clients"))


def clean_clients(raw: DataFrame) -> DataFrame:
    """Return typed client records with a ``postal_code_valid`` flag. Stateless, so it also works on a stream."""
    return typed_clients(raw).withColumn(
        "postal_code_valid", is_valid_postal_code("postal_code")
    )


def client_dedupe_order() -> list[Column | str]:
    """Return the sort keys that rank a client's highest-quality record first.

    The export has no update timestamp, so prefer records with an email, then those with a valid postal code.
    The remaining keys are only deterministic tie-breakers.
    """
    return [F.col("email").isNull(), ~F.col("postal_code_valid"), *CLIENT_DETAILS]


def rank_clients(cleaned: DataFrame) -> DataFrame:
    return with_row_number(
        cleaned, nulls_last(client_dedupe_order()), "dedupe_rank", by=["client_id"]
    )


def stg_clients(raw: DataFrame) -> DataFrame:
    """Clean all client records and assign a ``dedupe_rank`` within each client id.

    Most ids are unique, so for large exports a Bloom filter limits the ranking shuffle to possible duplicates.
    """
    cleaned = clean_clients(raw)
    if fits_broadcast(raw):
        return rank_clients(cleaned)
    duplicate_ids = (
        cleaned.groupBy("client_id")
        .count()
        .filter(F.col("count") > 1)
        .select("client_id")
    )
    bloom_filter = BloomFilter(materialize(duplicate_ids), ["client_id"])
    unique_clients = bloom_filter.stopped(cleaned).withColumn(
        "dedupe_rank", F.lit(1).cast("long")
    )
    return rank_clients(bloom_filter.passed(cleaned)).unionByName(unique_clients)


def typed_holdings(raw: DataFrame) -> DataFrame:
    return raw.select(*_typed_columns("raw_holdings"))


def stg_holdings(raw: DataFrame) -> DataFrame:
    """Parse all holdings, flagging listing currency mismatches and negative quantities."""
    return (
        typed_holdings(raw)
        .withColumn("expected_currency", listing_currency(F.col("ticker")))
        .withColumns(
            {
                "currency_mismatch": is_currency_mismatch(
                    F.col("currency"), F.col("expected_currency")
                ),
                "negative_quantity": is_negative(F.col("quantity")),
            }
        )
    )


def stg_prices(raw: DataFrame) -> DataFrame:
    """Parse closing prices without filtering, deduplicating or filling gaps."""
    return raw.select(*_typed_columns("raw_prices"))


def typed_rates(raw: DataFrame) -> DataFrame:
    """Return published rates with a parseable date and value. Implausible values are kept for the quality checks."""
    rates = raw.select(*_typed_columns("raw_fx_usdcad"))
    return rates.filter(F.col("rate_date").isNotNull() & F.col("usd_cad").isNotNull())


def daily_rates(observations: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forward-fill rates to every calendar day and flag the filled rows.

    A date with duplicate observations keeps one row per observation, each with that date's maximum rate. The
    duplicates fan out the holdings join, which is how the uniqueness check detects them.
    """
    published = observations.groupBy("rate_date").agg(
        F.max("usd_cad").alias("usd_cad"), F.count("*").alias("rows")
    )
    filled = fill_daily(published, "rate_date", horizon=horizon)
    repeat_count = F.when(F.col("is_carried_forward"), 1).otherwise(F.col("rows"))
    return repeat_rows(filled, repeat_count).select(
        "rate_date", "usd_cad", "is_carried_forward"
    )


def stg_fx(raw: DataFrame) -> DataFrame:
    """Build the daily USD/CAD series."""
    return daily_rates(typed_rates(raw))


@cache
def _typed_columns(table: str) -> tuple[Column, ...]:
    """Return a raw table's parsing expressions. Cached because building them takes hundreds of JVM calls."""
    return tuple(
        parser(column).alias(column) for column, parser in COLUMN_PARSERS[table].items()
    )

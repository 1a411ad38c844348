"""Core models: the star schema of advisors, clients and valued holdings.

All fact table lookups are left joins, so holdings with no matching price, rate or client are retained
and can be counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.domain import to_home_currency
from tallyward.functions.text import trimmed
from tallyward.operators.ordering import top_row_per_key
from tallyward.operators.sieve import sparse_join
from tallyward.operators.sizes import allows_broadcasts, fits_broadcast
from tallyward.operators.skew import FanoutLookup, lookup_join
from tallyward.plans.staging import client_dedupe_order
from tallyward.sources.scratch import materialize

CLIENT_COLUMNS = (
    "client_id",
    "first_name",
    "last_name",
    "email",
    "postal_code",
    "postal_code_valid",
    "province",
    "date_of_birth",
    "advisor_id",
)
FACT_COLUMNS = (
    "holding_id",
    "client_id",
    "ticker",
    "quantity",
    "book_value",
    "currency",
    "as_of_date",
    "currency_mismatch",
    "negative_quantity",
    "close_price",
    "usd_cad",
    "fx_carried_forward",
    "orphan_client",
    "market_value_local",
    "market_value_cad",
)


def dim_advisor(raw: DataFrame) -> DataFrame:
    """Return all advisor records, trimmed. Duplicate ids are kept, so deduplicate them before joining."""
    return raw.select(
        *[
            trimmed(column).alias(column)
            for column in ("advisor_id", "advisor_name", "branch")
        ]
    )


def dim_client(stg_clients: DataFrame) -> DataFrame:
    """Return the top-ranked record for each client id. Fields are never merged across duplicates."""
    return stg_clients.filter(F.col("dedupe_rank") == 1).select(*CLIENT_COLUMNS)


def deduplicate_clients(cleaned_clients: DataFrame, *extra_cols: Column) -> DataFrame:
    """Compute ``dim_client`` directly from cleaned records, without ranking the discarded duplicates."""
    return top_row_per_key(
        cleaned_clients,
        CLIENT_COLUMNS[:1],
        CLIENT_COLUMNS[1:],
        client_dedupe_order(),
        *extra_cols,
    )


def with_orphan_flag(holdings: DataFrame, clients: DataFrame) -> DataFrame:
    """Add ``orphan_client``, true when the client id is null or missing from the ``clients`` dimension."""
    client_lookup = clients.select("client_id", F.lit(False).alias("orphan_client"))
    return lookup_join(holdings, client_lookup, ["client_id"]).withColumn(
        "orphan_client", F.col("orphan_client").isNull()
    )


def with_orphan_flag_by_distinct_ids(
    holdings: DataFrame, clients: DataFrame
) -> DataFrame:
    """Like ``with_orphan_flag``, for holdings that are cheaper to scan twice than to shuffle.

    A large dimension is joined only to the holdings' distinct client ids. The unmatched ids are usually few
    enough to broadcast; otherwise, only the holdings that may reference one are shuffled.
    """
    if fits_broadcast(clients.select("client_id")):
        return with_orphan_flag(holdings, clients)
    unmatched_ids = materialize(
        holdings.select("client_id").distinct().join(clients, "client_id", "left_anti")
    )
    # sparse_join broadcasts its filter, so use it only when broadcasts are enabled.
    join_fn = sparse_join if allows_broadcasts(holdings.sparkSession) else lookup_join
    flagged = join_fn(
        holdings, unmatched_ids.withColumn("orphan_client", F.lit(True)), ["client_id"]
    )
    return flagged.withColumn(
        "orphan_client", F.coalesce("orphan_client", F.col("client_id").isNull())
    )


def build_close_price_lookup(prices: DataFrame) -> FanoutLookup:
    """Build a closing price lookup on ticker and exact statement date. Duplicate prices fan out the holding."""
    close_prices = prices.select(
        "ticker", F.col("price_date").alias("as_of_date"), "close_price"
    )
    return FanoutLookup(close_prices, ["ticker", "as_of_date"])


def build_fx_rate_lookup(rates: DataFrame) -> FanoutLookup:
    """Build a lookup of FX rate and carried-forward flag by statement date. Both are null outside the date range."""
    rates_by_date = rates.select(
        F.col("rate_date").alias("as_of_date"),
        "usd_cad",
        F.col("is_carried_forward").alias("fx_carried_forward"),
    )
    return FanoutLookup(rates_by_date, ["as_of_date"])


def with_market_values(priced_holdings: DataFrame) -> DataFrame:
    """Add unrounded local and CAD market values, using the declared currency even if it is flagged as a mismatch."""
    return priced_holdings.withColumn(
        "market_value_local", F.col("quantity") * F.col("close_price")
    ).withColumn(
        "market_value_cad",
        to_home_currency(
            F.col("market_value_local"), F.col("currency"), F.col("usd_cad")
        ),
    )


class Valuation:
    """Values holdings against fixed rate and price lookups, which are profiled once and reused across batches."""

    def __init__(self, rates: DataFrame, prices: DataFrame) -> None:
        self._rates = build_fx_rate_lookup(rates)
        self._closes = build_close_price_lookup(prices)

    def value(
        self, holdings: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        key_source = holdings if keys_from is None else keys_from
        return with_market_values(
            self._rates.attach(self._closes.attach(holdings, key_source), key_source)
        )

    def fact(self, holdings: DataFrame, clients: DataFrame) -> DataFrame:
        return self.value(
            with_orphan_flag_by_distinct_ids(holdings, clients), holdings
        ).select(*FACT_COLUMNS)


def valued_holdings(
    holdings: DataFrame, rates: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the fact table without the orphan flag, for reports that do not need to scan clients."""
    return Valuation(rates, prices).value(holdings)


def fct_holding(
    holdings: DataFrame, rates: DataFrame, prices: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return every holding with its price, FX rate, orphan flag and market value."""
    return Valuation(rates, prices).fact(holdings, clients)

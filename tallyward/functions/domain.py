"""Business rules for clients and holdings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.text import matches

# The firm reports in Canadian dollars. Toronto listings end in ".TO"; all others trade in US dollars.
HOME_CURRENCY = "CAD"
FOREIGN_CURRENCY = "USD"
HOME_TICKER_SUFFIX = ".TO"

# A Canadian postal code, such as "K1A 0B1".
POSTAL_CODE_PATTERN = "[A-Z][0-9][A-Z] [0-9][A-Z][0-9]"

# Sentinel value the CRM stores when the birth date was not collected.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def is_valid_postal_code(
    code: Column | str, pattern: str = POSTAL_CODE_PATTERN
) -> Column:
    """Return whether the code matches the pattern. A null code returns false, so it cannot silently pass a check."""
    return matches(code, pattern)


def null_if_placeholder_birth_date(birth_date: Column | str) -> Column:
    """Replace the placeholder birth date with null."""
    return F.nullif(birth_date, F.lit(PLACEHOLDER_BIRTH_DATE))


def listing_currency(ticker: Column, home_suffix: str = HOME_TICKER_SUFFIX) -> Column:
    """Return the trading currency of the ticker's exchange. A null ticker is treated as foreign."""
    return F.when(ticker.endswith(home_suffix), HOME_CURRENCY).otherwise(
        FOREIGN_CURRENCY
    )


def is_currency_mismatch(declared: Column, expected: Column) -> Column:
    """Return whether the currencies differ, counting a missing currency as a mismatch. Never returns null."""
    return ~declared.eqNullSafe(expected)


def is_negative(quantity: Column) -> Column:
    """Return whether the quantity is negative. Zero and null both return false."""
    return F.coalesce(quantity < 0, F.lit(False))


def to_home_currency(amount: Column, currency: Column, rate: Column) -> Column:
    """Convert from the declared currency. Home currency amounts need no rate; unsupported currencies return null."""
    return F.when(currency == HOME_CURRENCY, amount).when(
        currency == FOREIGN_CURRENCY, amount * rate
    )

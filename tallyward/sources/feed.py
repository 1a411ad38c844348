"""Parse stored responses from the exchange rate feed.

A valid response is ``{"observations": [{"d": "2026-01-05", "FXUSDCAD": {"v": "1.3712"}}, ...]}``. Responses are
parsed as variants because series names vary and one malformed observation must not invalidate the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.parsing import parse_date, parse_number
from tallyward.functions.text import null_if_empty

USD_CAD_SERIES = "FXUSDCAD"

# When several rates are published for the same date, the last in this sort order takes precedence.
PUBLICATION_ORDER = ("fetched_at", "payload_id", "entry_no")

_ENTRY_COLUMNS = ("payload_id", "entry_no", "fetched_at")
_FIRST_ERROR_STATUS = 400
_RECENT_PAYLOAD_LIMIT = 20


def flatten(
    payloads: DataFrame, series: str = USD_CAD_SERIES, rate: str = "usd_cad"
) -> DataFrame:
    """Return one row per observation with a parseable ``series`` value, keeping ``rate_date`` as a raw string."""
    day = F.col("day")
    raw_date = F.when(F.to_json(day).startswith('"'), null_if_empty(day.cast("string")))
    observations = _get_valid_observations(payloads, series, rate, day_type="variant")
    return observations.select(*_ENTRY_COLUMNS, raw_date.alias("rate_date"), rate)


def flatten_with_dates(
    payloads: DataFrame, series: str = USD_CAD_SERIES, rate: str = "usd_cad"
) -> DataFrame:
    """Like ``flatten``, but parse ``rate_date`` as a date and drop observations without a valid date."""
    observations = _get_valid_observations(payloads, series, rate, day_type="string")
    return observations.select(
        *_ENTRY_COLUMNS, parse_date("day").alias("rate_date"), rate
    ).dropna(subset="rate_date")


def flatten_all_series(payloads: DataFrame) -> DataFrame:
    """Like ``flatten_with_dates``, but include every ``series`` in the payloads."""
    dates = _extract_observations("struct<d: string>")["d"]
    quotes = _extract_observations("map<string, struct<v: string>>")
    observations = _explode_observations(
        payloads, F.arrays_zip(dates.alias("day"), quotes.alias("quotes"))
    ).withColumn("rate_date", parse_date("entry.day"))
    return (
        observations.select(
            *_ENTRY_COLUMNS,
            "rate_date",
            F.explode("entry.quotes").alias("series", "quote"),
        )
        .withColumn("rate", parse_number("quote.v"))
        .filter(F.col("rate_date").isNotNull() & F.col("rate").isNotNull())
        .drop("quote")
    )


def get_latest_daily_rates(
    rates: DataFrame, rate: str = "usd_cad", by: tuple[str, ...] = ()
) -> DataFrame:
    """Return the latest published rate for each date, with its ``payload_id``. Supports streaming DataFrames."""
    latest = F.max(F.struct(*PUBLICATION_ORDER, rate)).alias("latest")
    return (
        rates.groupBy(*by, "rate_date")
        .agg(latest)
        .select(*by, "rate_date", f"latest.{rate}", "latest.payload_id")
    )


def get_rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Return payloads with a failed request or an unexpected structure, along with the rejection reason."""
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status >= _FIRST_ERROR_STATUS, "http_error")
        .when(_extract_observations("variant").isNull(), "unexpected_body")
    )
    return (
        _parse_payloads(payloads)
        .select(*payloads.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def with_usable_flag(payloads: DataFrame, series: str = USD_CAD_SERIES) -> DataFrame:
    """Add a ``usable`` column that is true if the payload has at least one parseable ``series`` value."""
    has_rate = F.exists(
        _extract_observations(_build_observation_schema(series)),
        lambda entry: parse_number(entry[series]["v"]).isNotNull(),
    )
    return _parse_payloads(payloads).select(
        *payloads.columns, F.coalesce(has_rate, F.lit(False)).alias("usable")
    )


def get_latest_usable_payload_id(
    payloads: DataFrame, series: str = USD_CAD_SERIES
) -> int | None:
    """Return the ``payload_id`` of the most recently fetched usable payload, or None if there is none.

    A recent payload is almost always usable, so older payloads are parsed only as a fallback.
    """
    successful_payloads = payloads.filter(F.col("http_status") < _FIRST_ERROR_STATUS)
    recent_fetches = (
        successful_payloads.select("fetched_at")
        .orderBy(F.desc("fetched_at"))
        .limit(_RECENT_PAYLOAD_LIMIT)
    )
    is_recent = F.col("fetched_at") >= recent_fetches.agg(F.min("fetched_at")).scalar()
    latest_usable_id = F.max_by(
        "payload_id", F.when(F.col("usable"), F.struct("fetched_at", "payload_id"))
    )
    for candidates in (
        successful_payloads.filter(is_recent),
        successful_payloads.filter(~is_recent),
    ):
        payload_id = (
            with_usable_flag(candidates, series).agg(latest_usable_id).first()[0]
        )
        if payload_id is not None:
            return payload_id
    return None


def _parse_payloads(payloads: DataFrame) -> DataFrame:
    # JSON allows duplicate keys. Spark supports them only through this session config, not a parser option.
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so append the body's hash as a sentinel that trailing data cannot forge.
    wrapped_body = F.concat(F.lit("["), "body", F.lit(',"'), F.md5("body"), F.lit('"]'))
    return payloads.withColumn(
        "_answer",
        F.try_parse_json(
            F.when(F.col("http_status") < _FIRST_ERROR_STATUS, wrapped_body)
        ),
    )


def _extract_observations(entry_type: str) -> Column:
    """Extract the observations array. Values that do not match ``entry_type`` become null without affecting others."""
    is_fully_parsed = F.try_variant_get("_answer", "$[1]", "string") == F.md5("body")
    return F.when(
        is_fully_parsed,
        F.try_variant_get("_answer", "$[0].observations", f"array<{entry_type}>"),
    )


def _build_observation_schema(series: str, day_type: str = "string") -> str:
    if series.lower() in ("", "d") or "`" in series:
        raise ValueError(f"{series!r} cannot be the name of a series")
    return f"struct<d: {day_type}, `{series}`: struct<v: string>>"


def _explode_observations(payloads: DataFrame, observations: Column) -> DataFrame:
    exploded_df = _parse_payloads(payloads).select(
        "payload_id",
        "fetched_at",
        F.posexplode(observations).alias("position", "entry"),
    )
    return exploded_df.withColumn("entry_no", F.col("position") + 1)


def _get_valid_observations(
    payloads: DataFrame, series: str, rate: str, day_type: str
) -> DataFrame:
    entry = F.col("entry")
    return (
        _explode_observations(
            payloads, _extract_observations(_build_observation_schema(series, day_type))
        )
        .withColumns({"day": entry["d"], rate: parse_number(entry[series]["v"])})
        .filter(F.col(rate).isNotNull())
    )

from __future__ import annotations

import math
import random
import re
import sys
import unicodedata
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from tallyward.functions import domain, parsing, text, values
from tallyward.session import create_local_dataframe
from tests.comparison import assert_rows
from tests.support import settings


def assert_maps(spark, column_fn, expected: dict, data_type: str = "string") -> None:
    input_df = create_local_dataframe(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert_rows(input_df.select("value", column_fn(F.col("value"))), expected.items())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def generate_mutations(originals: list[str], alphabet: str) -> set[str]:
    """Return the original strings plus synthetic variants with random character edits."""
    rng = random.Random(1)
    variants = set(originals)
    for _ in range(3):
        for original in rng.choices(sorted(variants), k=1500):
            position = rng.randrange(len(original) + 1)
            variants.add(
                original[:position]
                + rng.choice(["", *alphabet])
                + original[position + rng.randrange(2) :]
            )
    return variants


def test_space_separators_match_unicode_zs_category():
    zs_chars = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Zs"
    }
    assert set(text.SPACE_SEPARATORS) == zs_chars


def test_trimming_keeps_tabs_line_breaks_and_inner_spaces(spark):
    cases = {
        "  a b ": "a b",
        "\u00a0 é\u3000": "é",
        " \ta\n ": "\ta\n",
        " \u2003": "",
        "\u200ba": "\u200ba",
    }
    assert_maps(spark, text.trimmed, {**cases, None: None})


def test_parse_date_matches_python_reference(spark, either_ansi_mode):
    def parse_expected(value: str) -> date | None:
        match = re.fullmatch(
            r"\s*(\d{4})[-/](\d\d?)[-/](\d\d?)(?:[ T]\d\d:\d\d(?::\d\d)?)?\s*",
            value,
            re.ASCII,
        )
        try:
            return date(*map(int, match.groups())) if match else None
        except ValueError:
            return None

    originals = [
        "2024-02-29",
        "2023/2/28",
        "0001-01-01",
        "1582-10-10",
        "2026-09-18T23:59:59",
        "2026-09",
        "2026",
    ]
    assert_maps(
        spark,
        parsing.parse_date,
        {
            value: parse_expected(value)
            for value in generate_mutations(originals, "0139-/ T:\n+x٣")
        },
    )


def test_parse_number_matches_python_reference(spark, either_ansi_mode):
    def parse_expected(value: str) -> float | None:
        is_signed_nan = re.search("[+-]nan", value, re.IGNORECASE)
        try:
            return (
                float(value)
                if value.isascii() and "_" not in value and not is_signed_nan
                else None
            )
        except ValueError:
            return None

    originals = ["12", "-1.50", ".5", "1e-3", "0x1p3", "NaN", "-INF", "Infinity"]
    variants = generate_mutations(originals, "019.eE+-df_, \t٣")
    assert_maps(
        spark,
        parsing.parse_number,
        {value: parse_expected(value) for value in variants},
    )


def test_parse_integer_rounds_half_away_from_zero_and_returns_null_on_overflow(
    spark, either_ansi_mode
):
    cases = {
        "12.5": 13,
        "-12.5": -13,
        "1e2": 100,
        "0.49999999999999994": 0,
        "-0.4": 0,
        "0.5": 1,
        " 7\n": 7,
    }
    boundary_cases = {
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        "-2147483648": -2147483648,
        "-2147483648.5": None,
    }
    assert_maps(
        spark,
        parsing.parse_integer,
        {**cases, **boundary_cases, "NaN": None, "inf": None, "ten": None, None: None},
    )


def test_is_valid_postal_code_returns_false_for_null_and_malformed_values(spark):
    invalid_codes = [
        None,
        "",
        "K1A0B1",
        "K1A  0B1",
        "K1A 0B1\n",
        "K1A\u00a00B1",
        "É1A 0B1",
        "98101",
    ]
    assert_maps(
        spark,
        domain.is_valid_postal_code,
        {"K1A 0B1": True, **dict.fromkeys(invalid_codes, False)},
    )


def test_only_toronto_listings_trade_in_cad(spark):
    assert_maps(
        spark,
        domain.listing_currency,
        {"ELM.TO": "CAD", "ELMTO": "USD", "A.TO.B": "USD", None: "USD"},
    )


def test_is_finite_excludes_null_nan_and_infinities(spark):
    non_finite_cases = dict.fromkeys([None, math.nan, math.inf, -math.inf], False)
    assert_maps(
        spark, values.is_finite, {0.0: True, -1e308: True, **non_finite_cases}, "double"
    )


def test_ids_are_padded_but_never_truncated(spark):
    cases = {1: "H000001", 999_999: "H999999", 1_000_000: "H1000000"}
    assert_maps(
        spark, lambda number: values.format_prefixed_id(number, "H", 6), cases, "bigint"
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 1, 4, 23, 59, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 12, tzinfo=timezone.utc),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_maps(
            spark,
            values.utc_date,
            {timestamp: timestamp.date() for timestamp in timestamps},
            "timestamp",
        )

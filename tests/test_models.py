"""Tests for the staging and core models using hand-written rows. All people and addresses are fictitious."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyward.plans import core, models, queries, staging
from tallyward.plans.models import LazyModels
from tallyward.sources.warehouse import split_table_name
from tests.comparison import assert_rows, collect_rows
from tests.support import (
    make_input_table,
    get_query_plan,
    settings,
    count_shuffled_rows,
)

FRIDAY = "2026-01-02"
SATURDAY = "2026-01-03"
MONDAY = "2026-01-05"


def make_client(
    client_id="C1",
    first_name="Ina",
    email="ina@example.com",
    postal_code="K1A 0B1",
    advisor_id="A1",
):
    return (
        client_id,
        first_name,
        "Moss",
        email,
        postal_code,
        "ON",
        "1980-05-06",
        advisor_id,
    )


def test_client_cleaning_preserves_name_case(spark):
    raw = [
        (
            " C1\u00a0",
            " iNa",
            "  MOSS ",
            " Ina@Example.COM ",
            "k1a 0b1 ",
            " on",
            "1980/5/6",
            "A1 ",
        )
    ]
    cleaned = (
        "C1",
        "iNa",
        "MOSS",
        "ina@example.com",
        "K1A 0B1",
        "on",
        date(1980, 5, 6),
        "A1",
        True,
        1,
    )
    assert_rows(
        staging.stg_clients(make_input_table(spark, "raw_clients", raw)), [cleaned]
    )


@pytest.mark.parametrize(
    ("better", "worse"),
    [
        pytest.param(
            {"postal_code": None},
            {"first_name": "INA", "email": None},
            id="email first",
        ),
        pytest.param(
            {}, {"first_name": "INA", "email": "  "}, id="a blank email is none"
        ),
        pytest.param(
            {},
            {"first_name": "INA", "postal_code": None},
            id="then a valid postal code",
        ),
        pytest.param({"first_name": "INA"}, {}, id="then the name by code point"),
        pytest.param(
            {"first_name": "Zed"}, {"first_name": None}, id="a missing name last"
        ),
    ],
)
def test_deduplication_keeps_top_ranked_record_intact(spark, better, worse):
    raw = make_input_table(
        spark,
        "raw_clients",
        [make_client(**worse), make_client(**better, advisor_id="A2")],
    )
    deduplicated = core.dim_client(staging.stg_clients(raw))
    assert_rows(deduplicated.select("advisor_id"), [("A2",)])
    assert_rows(core.deduplicate_clients(staging.clean_clients(raw)), deduplicated)


def test_null_ids_are_deduplicated_separately_from_empty_ids(spark):
    raw = make_input_table(
        spark,
        "raw_clients",
        [
            make_client(None),
            make_client(None, "Bo"),
            make_client(" "),
            make_client("c1"),
            make_client("C1"),
        ],
    )
    assert_rows(
        core.dim_client(staging.stg_clients(raw)).select("client_id"),
        [(None,), ("",), ("c1",), ("C1",)],
    )


def test_fx_rates_are_forward_filled_over_gaps_and_one_week_past_last_rate(spark):
    raw = [
        (FRIDAY, "1.3"),
        (SATURDAY, "n/a"),
        (MONDAY, "1.4"),
        (MONDAY, "1.5"),
        ("someday", "9"),
    ]
    daily_rates = staging.stg_fx(
        make_input_table(spark, "raw_fx_usdcad", raw)
    ).withColumn("rate_date", F.day("rate_date"))
    published = [(2, 1.3, False), (5, 1.5, False), (5, 1.5, False)]
    assert_rows(
        daily_rates,
        [
            *published,
            (3, 1.3, True),
            (4, 1.3, True),
            *[(day, 1.5, True) for day in range(6, 13)],
        ],
    )


def test_fact_table_retains_and_flags_invalid_rows(spark, either_route):
    holdings = [
        ("home", "C1", " elm.to", "10", "1", "cad", FRIDAY),
        ("foreign", "C1", "OAK", "10", "1", "USD", FRIDAY),
        ("swapped", "C1", "ELM.TO", "10", "1", "USD", FRIDAY),
        ("euro", "C1", "OAK", "10", "1", "EUR", FRIDAY),
        ("short", "C1", "OAK", "-1", "1", "USD", FRIDAY),
        ("weekend", "C1", "OAK", "10", "1", "USD", SATURDAY),
        ("orphan", "C2", "OAK", "10", "1", "USD", FRIDAY),
        ("priced twice", "C1", "OAK", "10", "1", "USD", MONDAY),
        ("before any rate", "C1", "ELM.TO", "10", "1", "CAD", "2025-12-01"),
        (None,) * 7,
    ]
    closes = [
        (FRIDAY, "ELM.TO", "2"),
        (FRIDAY, "OAK", "4"),
        (MONDAY, "OAK", "6"),
        (MONDAY, "OAK", "8"),
    ]
    prices = [
        (*close, None)
        for close in [*closes, ("2025-12-01", "ELM.TO", "3"), (None, None, "1")]
    ]
    fact = core.fct_holding(
        staging.stg_holdings(make_input_table(spark, "raw_holdings", holdings)),
        staging.stg_fx(make_input_table(spark, "raw_fx_usdcad", [(FRIDAY, "1.5")])),
        staging.stg_prices(make_input_table(spark, "raw_prices", prices)),
        core.dim_client(
            staging.stg_clients(
                make_input_table(
                    spark, "raw_clients", [make_client(), make_client(None)]
                )
            )
        ),
    )
    flags = (
        "currency_mismatch",
        "negative_quantity",
        "orphan_client",
        "fx_carried_forward",
    )
    assert_rows(
        fact.select("holding_id", "market_value_cad", *flags),
        [
            ("home", 20.0, False, False, False, False),
            ("foreign", 60.0, False, False, False, False),
            ("swapped", 30.0, True, False, False, False),
            ("euro", None, True, False, False, False),
            ("short", -6.0, False, True, False, False),
            ("weekend", None, False, False, False, True),
            ("orphan", 60.0, False, False, True, False),
            ("priced twice", 90.0, False, False, False, True),
            ("priced twice", 120.0, False, False, False, True),
            ("before any rate", 30.0, False, False, False, None),
            (None, None, True, False, True, None),
        ],
    )


def test_materialized_model_stats_match_lazy_models(spark, odd_data):
    lazy_models = LazyModels(spark, odd_data)
    expected = []
    for name in models.MODEL_NAMES:
        rows = collect_rows(lazy_models.read(name))
        null_count = sum(row.count(None) for row in rows)
        expected.append(
            (
                *split_table_name(name),
                ",".join(lazy_models.read(name).columns),
                len(rows),
                null_count,
            )
        )
    assert_rows(queries.build_warehouse(spark, odd_data), expected)


@pytest.mark.parametrize(
    "model", [models.STG_HOLDINGS, models.STG_PRICES, models.DIM_ADVISOR]
)
def test_row_level_models_do_not_shuffle(spark, small_data, model):
    assert "Exchange" not in get_query_plan(LazyModels(spark, small_data).read(model))


def test_fact_table_prunes_client_scan_to_id_column(spark, small_data):
    plan = get_query_plan(LazyModels(spark, small_data).fct_holding)
    assert "ReadSchema: struct<client_id:string>" in plan
    assert "email" not in plan


def test_large_dimension_does_not_shuffle_holdings(spark):
    def make_client_ids(count: int):
        return spark.range(count).select(F.col("id").cast("string").alias("client_id"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        flagged = core.with_orphan_flag_by_distinct_ids(
            make_client_ids(50_002), make_client_ids(50_000)
        )
        assert "hashpartitioning" not in get_query_plan(flagged)
        assert_rows(flagged.filter("orphan_client"), [("50000", True), ("50001", True)])


def test_matched_holdings_are_not_shuffled_when_orphans_exceed_broadcast_threshold(
    spark,
):
    client_ids = [f"C{key}" for key in range(3_000)]
    holdings, clients = (
        make_input_table(
            spark, "raw_clients", [make_client(key) for key in keys]
        ).select("client_id")
        for keys in ([*client_ids, "X1", "X1", "X2", None], [*client_ids, None])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        flagged = core.with_orphan_flag_by_distinct_ids(holdings, clients)
        assert len(flagged.collect()) == 3_004
    assert count_shuffled_rows(flagged) < 100
    assert_rows(
        flagged,
        [
            *[(key, False) for key in client_ids],
            *[(key, True) for key in ("X1", "X1", "X2", None)],
        ],
    )


def test_lookups_above_threshold_are_not_broadcast(spark, small_data, large_routes):
    assert "Broadcast" not in get_query_plan(LazyModels(spark, small_data).fct_holding)


def test_ranking_large_export_shuffles_only_duplicate_clients(spark):
    duplicates = [
        make_client(key, email=email)
        for key in (" C1", None)
        for email in (None, "a@example.com")
    ]
    raw = make_input_table(
        spark,
        "raw_clients",
        [*duplicates, *[make_client(f"C{key}") for key in range(1_000)]],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        staged = staging.stg_clients(raw)
        ranked = [tuple(row) for row in staged.collect()]
    assert count_shuffled_rows(staged) < 50
    assert_rows(staging.rank_clients(staging.clean_clients(raw)), ranked)

"""Tests for the ML models: quality on the holdout set and behaviour with little training data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.learning import (
    anomalies,
    imputation,
    logistic,
    matching,
    queries,
    segments,
    slips,
)
from tallyward.learning.common import is_held_out
from tallyward.plans.models import LazyModels
from tallyward.sources.warehouse import Warehouse
from tests.comparison import assert_rows, collect_rows
from tests.sample_data import make_clean_tables, write_tables
from tests.support import settings, stages_run


def test_slip_model_ranks_holdout_defects_highest(spark, medium_data):
    scores = sorted(
        queries.silent_defect_model(spark, medium_data).collect(),
        key=lambda row: (-row.score, row[0]),
    )
    defect_count = sum(row.is_defect for row in scores)
    assert defect_count > 0 and all(row.holding_id[-1] in "05" for row in scores)
    assert sum(row.is_defect for row in scores[:defect_count]) >= 0.65 * defect_count


def test_matcher_agrees_with_holdout_labels(spark, medium_data):
    labeled_pairs = (
        queries.duplicate_client_matcher(spark, medium_data)
        .dropna(subset="same_person")
        .collect()
    )
    assert len(labeled_pairs) >= 100
    assert sum(
        row.same_person == row.predicted_same for row in labeled_pairs
    ) >= 0.9 * len(labeled_pairs)


def test_most_holdout_book_values_are_estimated_within_25_percent(spark, medium_data):
    holdout = (
        queries.book_value_imputation(spark, medium_data)
        .where("NOT is_imputed")
        .collect()
    )
    assert len(holdout) >= 100
    assert sum(
        abs(row.estimated_book_value / row.book_value - 1) <= 0.25 for row in holdout
    ) >= 0.5 * len(holdout)


def test_segments_are_compact_and_assign_clients_to_nearest_centroid(
    spark, medium_data
):
    clients = queries.client_segments(spark, medium_data).toArrow().to_pandas()
    features = clients[list(segments.FEATURES)].to_numpy()
    labels = clients["segment"].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(points)), labels].sum() <= 0.45 * (points**2).sum()


def test_injected_error_gets_highest_anomaly_score(spark, tmp_path):
    tables = make_clean_tables(100)
    holding_id, client_id, ticker, quantity, *rest = tables["raw_holdings"].pop(150)
    tables["raw_holdings"] += [
        (holding_id, client_id, ticker, quantity + "00", *rest),
        (None,) * 7,
    ]
    ranked = (
        queries.holding_anomaly_scores(spark, write_tables(tmp_path, tables))
        .orderBy("anomaly_rank")
        .collect()
    )
    assert [row.anomaly_rank for row in ranked] == list(
        range(1, len(tables["raw_holdings"]) + 1)
    )
    assert (ranked[0].holding_id, ranked[0].reason) == (holding_id, "cost_for_security")
    assert (ranked[-1].holding_id, ranked[-1].anomaly_score, ranked[-1].reason) == (
        None,
        0,
        None,
    )


@pytest.mark.parametrize(
    ("query", "column", "low", "high"),
    [
        (queries.silent_defect_model, "score", 0, 1),
        (queries.duplicate_client_matcher, "match_score", 0, 1),
        (queries.book_value_imputation, "estimated_book_value", math.ulp(0), math.inf),
        (queries.client_segments, "segment", 0, 4),
        (queries.holding_anomaly_scores, "anomaly_score", 0, math.inf),
    ],
)
def test_results_are_finite_for_dirty_input_and_empty_for_empty_input(
    spark, odd_data, empty_data, query, column, low, high
):
    values = [value for (value,) in collect_rows(query(spark, odd_data).select(column))]
    assert values and all(
        math.isfinite(value) and low <= value <= high for value in values
    )
    assert query(spark, empty_data).isEmpty()


def test_holdout_labels_do_not_leak_into_slip_model(spark, warehouse, odd_data):
    lazy_models = LazyModels(spark, odd_data)
    labels = lazy_models.input("defect_manifest").where(
        is_held_out(F.col("defect_key"))
    )
    scores = slips.train_slip_model(
        warehouse, lazy_models.stg_holdings, lazy_models.stg_prices, labels
    ).collect()
    assert any(row.is_defect for row in scores)
    assert len({row.score for row in scores}) == 1


def test_holdout_book_values_do_not_leak_into_estimates(spark, warehouse, odd_data):
    def get_estimates(holdings):
        return imputation.impute_book_values(
            warehouse, holdings, lazy_models.stg_prices
        ).drop("book_value")

    lazy_models = LazyModels(spark, odd_data)
    tripled = F.col("book_value") * F.when(
        is_held_out(F.col("holding_id")), 3
    ).otherwise(1)
    assert_rows(
        get_estimates(lazy_models.stg_holdings.withColumn("book_value", tripled)),
        get_estimates(lazy_models.stg_holdings),
    )


def test_saved_matcher_scores_pairs_symmetrically(spark, warehouse, odd_data):
    lazy_models = LazyModels(spark, odd_data)
    scores = matching.train_match_model(
        warehouse, lazy_models.input("match_reviews"), lazy_models.dim_client
    )
    swapped = scores.select("review_id", "client_id_b", "client_id_a").toDF(
        "review_id", "client_id_a", "client_id_b"
    )
    reopened = Warehouse(spark, warehouse.root)
    rescored = matching.score_matches(
        reopened, matching.build_match_features(swapped, lazy_models.dim_client)
    )
    assert_rows(
        rescored.select("review_id", "match_score"),
        scores.select("review_id", "match_score"),
    )
    assert warehouse.exists(f"{matching.MODEL}_quality")


def test_only_holding_of_rare_security_is_scored_against_firm_baseline(spark, tmp_path):
    tables = make_clean_tables(100)
    tables["raw_holdings"].append(
        ("H-RARE", "C-NEW", "RARE", "900000000", "5", "USD", "2026-01-05")
    )
    top_anomaly = (
        queries.holding_anomaly_scores(spark, write_tables(tmp_path, tables))
        .where("anomaly_rank = 1")
        .first()
    )
    assert top_anomaly.holding_id == "H-RARE" and top_anomaly.anomaly_score > 10


@pytest.mark.parametrize(("iterations", "converged"), [(1, False), (100, True)])
def test_saved_model_records_convergence_status(
    spark, warehouse, monkeypatch, iterations, converged
):
    for module in (logistic, segments):
        monkeypatch.setattr(module, "MAX_ITERATIONS", iterations)
    df = spark.range(0, 200, 1, 1)
    weights = logistic.fit(
        df.selectExpr("id % 2 = 0 AS even", "id % 4 = 0 OR id = 1 AS fits"),
        ["even"],
        "fits",
    )
    segments.fit_segments(
        warehouse, df.select(*[F.sqrt("id").alias(name) for name in segments.FEATURES])
    )
    assert (
        weights.first().converged
        == warehouse.read(segments.MODEL).first().converged
        == converged
    )


def test_anomaly_scoring_does_not_shuffle_baseline_stats_with_holdings(spark):
    fact = spark.range(0, 40_000, 1, 2).selectExpr(
        "string(id) AS holding_id",
        "string(pmod(hash(id, 1), 4000)) AS client_id",
        "string(pmod(hash(id, 2), 50)) AS ticker",
        "DATE '2026-01-05' AS as_of_date",
        "pmod(hash(id, 3), 5000) + 1 AS quantity",
        "double(pmod(hash(id, 4), 5000) + 1) AS book_value",
        "double(pmod(hash(id, 5), 5000) + 1) AS close_price",
        "quantity * close_price AS market_value_cad",
    )
    clients = spark.range(4_000).selectExpr(
        "string(id) AS client_id", "string(id % 400) AS advisor_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), stages_run(
        spark
    ) as stages:
        assert anomalies.anomaly_scores(fact, clients).count() == 40_000
    assert max(stage.shuffleWriteBytes() for stage in stages) < 65 * 40_000

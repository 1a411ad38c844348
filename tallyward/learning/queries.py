"""Training entry points that read a directory of input tables. Models are saved to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.learning import anomalies, imputation, matching, segments, slips
from tallyward.plans.models import LazyModels
from tallyward.portfolio.queries import lazy_client_aum
from tallyward.sources.warehouse import Warehouse


def silent_defect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each holdout holding's quantity was entered with extra zeros."""
    models = LazyModels(spark, data_dir)
    labels = models.input("defect_manifest")
    return slips.train_slip_model(
        Warehouse.scratch(spark), models.stg_holdings, models.stg_prices, labels
    )


def duplicate_client_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the client pair in each unlabelled or holdout review is a duplicate."""
    models = LazyModels(spark, data_dir)
    return matching.train_match_model(
        Warehouse.scratch(spark), models.input("match_reviews"), models.dim_client
    )


def book_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and flag missing book values, and estimate holdout values for evaluation."""
    models = LazyModels(spark, data_dir)
    return imputation.impute_book_values(
        Warehouse.scratch(spark), models.stg_holdings, models.stg_prices
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by AUM, number of holdings and USD share."""
    return segments.segment_clients(
        Warehouse.scratch(spark), lazy_client_aum(LazyModels(spark, data_dir))
    )


def holding_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all holdings by anomaly score relative to their security, client and peer group."""
    models = LazyModels(spark, data_dir)
    return anomalies.anomaly_scores(models.valued_holdings, models.dim_client)

"""Detection of quantities entered with extra zeros (slips), which look plausible and pass all validation checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.learning import logistic
from tallyward.learning.common import (
    is_held_out,
    report_model_metrics,
    compute_median_closes,
    unit_cost,
)
from tallyward.operators.skew import lookup_join, with_group_totals
from tallyward.sources.scratch import materialize
from tallyward.sources.warehouse import Warehouse

SLIP_DEFECT = "holding_quantity_slip"
MODEL = "ml.slip_model"

# Thresholds on the ratio of median close price to recorded unit cost. Each defines one feature.
PRICE_TO_COST_THRESHOLDS = (2, 3, 5, 8, 15, 40)
QUANTITY_THRESHOLDS = (100, 1_000, 10_000)


def _feature_conditions() -> dict[str, Column]:
    """Build the feature conditions. An extra zero yields a round quantity and a unit cost near 10% of the price."""
    shares = F.abs(F.col("quantity").cast("long"))
    is_round = (shares > 0) & (shares % 10 == 0)
    price_to_cost = F.try_divide("typical_close", unit_cost())
    ratio_to_min_shares = F.try_divide(shares, "fewest_shares")
    return {
        "round": is_round,
        "round_hundred": is_round & (shares % 100 == 0),
        "round_without_cost": is_round & price_to_cost.isNull(),
        **{
            f"round_over_{threshold}": is_round & (shares >= threshold)
            for threshold in QUANTITY_THRESHOLDS
        },
        **{
            f"round_and_{threshold}_times_cost": is_round & (price_to_cost >= threshold)
            for threshold in PRICE_TO_COST_THRESHOLDS
        },
        "round_and_above_other_statements": is_round & (ratio_to_min_shares >= 5),
        "tenfold_of_other_statement": ratio_to_min_shares.isin(10, 100),
        "round_and_same_on_other_statements": is_round
        & (F.col("statement_rows") > 1)
        & (ratio_to_min_shares == 1),
    }


def build_slip_features(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Build one feature row per holding ID. A feature is true if it is true for any row with that ID."""
    lot_keys = ["client_id", "ticker", "book_value"]
    shares = F.abs(F.col("quantity").cast("long"))
    # Lots with a null book value cannot be matched across statements.
    lot_shares = F.when((shares > 0) & F.col("book_value").isNotNull(), shares)
    lot_aggregates = {
        "fewest_shares": F.min(lot_shares),
        "statement_rows": F.count(lot_shares),
    }
    enriched_df = with_group_totals(
        holdings.dropna(subset="holding_id"), lot_keys, lot_aggregates
    )
    enriched_df = lookup_join(
        enriched_df, compute_median_closes(prices), ["ticker"], keys_from=holdings
    )
    conditions = _feature_conditions()
    return (
        enriched_df.select("holding_id", *logistic.to_feature_columns(conditions))
        .groupBy("holding_id")
        .agg(*[F.bool_or(name).alias(name) for name in conditions])
    )


def score_slips(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Add the saved model's ``score`` to the output of ``build_slip_features``."""
    return features_df.withColumn("score", logistic.probability(warehouse.read(MODEL)))


def train_slip_model(
    warehouse: Warehouse, holdings: DataFrame, prices: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Train on testers' labels from the defect manifest, save the model, and return scores for the holdout IDs."""
    labels = manifest.filter(F.col("defect") == SLIP_DEFECT).select(
        F.col("defect_key").alias("holding_id"), F.lit(True).alias("is_defect")
    )
    features_df = build_slip_features(holdings, prices)
    examples = materialize(
        features_df.join(labels.distinct(), "holding_id", "left").fillna(
            {"is_defect": False}
        )
    )
    is_holdout = is_held_out(F.col("holding_id"))
    warehouse.replace(
        MODEL,
        logistic.fit(
            examples.filter(~is_holdout), features_df.columns[1:], "is_defect"
        ),
    )
    scored_df = score_slips(warehouse, examples.filter(is_holdout)).select(
        "holding_id", "is_defect", "score"
    )
    report_model_metrics(
        warehouse,
        MODEL,
        logistic.compute_classification_metrics(scored_df, "score", "is_defect"),
    )
    return scored_df

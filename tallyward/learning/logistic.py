"""Logistic regression on boolean features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.session import create_local_dataframe
from tallyward.sources.scratch import materialize

INTERCEPT = "(intercept)"
MAX_ITERATIONS = 40
TOLERANCE = 1e-4


def to_feature_columns(conditions: Mapping[str, Column]) -> list[Column]:
    """Convert named conditions to boolean feature columns, treating null as false."""
    return [
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in conditions.items()
    ]


def fit(train_df: DataFrame, feature_cols: Sequence[str], label: str) -> DataFrame:
    """Fit one ``weight`` per feature (``signal``). For empty or single-class input, only the intercept is set.

    Identical examples are aggregated into a few count-weighted rows for the optimiser to iterate over, so
    the training data is scanned only once regardless of size. ``converged`` is false if the optimiser
    reached the iteration limit.
    """
    weighted_df = materialize(
        train_df.groupBy(
            *feature_cols, F.col(label).cast("double").alias("label")
        ).count()
    )
    class_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    converged = True
    if len(class_counts) < 2:
        weights = {
            INTERCEPT: math.log(
                (class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)
            )
        }
    else:
        model = LogisticRegression(
            weightCol="count",
            # Equivalent to a fixed prior on the weights: regularisation weakens as the training set grows.
            regParam=0.5 / sum(class_counts.values()),
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(
            VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            ).transform(weighted_df)
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_cols, map(float, model.coefficients))),
        }
        converged = model.summary.totalIterations < MAX_ITERATIONS
    rows = [(feature, weight, converged) for feature, weight in weights.items()]
    return create_local_dataframe(
        train_df.sparkSession, rows, "signal string, weight double, converged boolean"
    ).coalesce(1)


def probability(model_df: DataFrame) -> Column:
    """Return a saved model's predicted probability as an expression over its feature columns."""
    weights = dict(model_df.select("signal", "weight").collect())
    log_odds = F.lit(weights.pop(INTERCEPT))
    for feature, weight in sorted(weights.items()):
        log_odds += F.when(F.col(feature), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-log_odds))


def compute_classification_metrics(
    scored_df: DataFrame, score_col: str, label: str
) -> DataFrame:
    """Return one row of counts, accuracy, precision and recall at a 0.5 threshold, ignoring unlabelled rows."""
    actual = F.col(label)
    predicted = F.col(score_col) >= 0.5
    true_positives = F.count_if(actual & predicted)
    return scored_df.filter(actual.isNotNull()).agg(
        F.count("*").alias("examples"),
        F.count_if(actual).alias("positives"),
        F.avg((actual == predicted).cast("int")).alias("accuracy"),
        F.try_divide(true_positives, F.count_if(predicted)).alias("precision"),
        F.try_divide(true_positives, F.count_if(actual)).alias("recall"),
    )

"""K-means client segmentation by portfolio size, number of holdings and currency mix."""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.values import clamp, is_finite
from tallyward.operators.sampling import DEFAULT_SEED
from tallyward.session import create_local_dataframe
from tallyward.sources.scratch import materialize
from tallyward.sources.warehouse import Warehouse

MODEL = "ml.client_segments"
FEATURES = ("log_aum", "log_holdings", "usd_share")

NUM_SEGMENTS = 5
MAX_ITERATIONS = 60
# Convergence tolerance in standard deviations: training stops once no centroid moves further than this.
TOLERANCE = 0.005
MIN_STDDEV = 1e-9


def build_portfolio_features(aum_df: DataFrame) -> DataFrame:
    """Build features for each client whose latest statement has a finite AUM of at least one dollar."""
    aum = F.col("aum_cad")
    return aum_df.filter(F.col("is_latest") & (aum >= 1) & is_finite(aum)).select(
        "client_id",
        F.log(aum).alias("log_aum"),
        F.log("holdings").alias("log_holdings"),
        clamp(F.try_divide("usd_aum_cad", aum), 0.0, 1.0).alias("usd_share"),
    )


def fit_segments(
    warehouse: Warehouse,
    clients: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    seed: int = DEFAULT_SEED,
) -> None:
    """Fit k-means on the standardised features, and save the centroids and scaling parameters.

    Segments are numbered by ascending portfolio size. ``converged`` is false if the fit reached the iteration limit.
    """
    feature_stats = clients.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in FEATURES]
    ).first()
    rows = []
    if feature_stats[0][0] is not None:
        scaled_df = clients.select(
            *[_standardise(name, *feature_stats[name]).alias(name) for name in FEATURES]
        )
        train_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(scaled_df)
        model = KMeans(
            k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        ).fit(train_df)
        rows = [
            (
                segment,
                name,
                coordinate,
                *feature_stats[name],
                model.summary.numIter < MAX_ITERATIONS,
            )
            for segment, centroid in enumerate(
                sorted(centroid.tolist() for centroid in model.clusterCenters())
            )
            for name, coordinate in zip(FEATURES, centroid)
        ]
    schema = "segment int, feature string, centre double, mean double, deviation double, converged boolean"
    warehouse.replace(
        MODEL, create_local_dataframe(warehouse.spark, rows, schema).coalesce(1)
    )


def assign_segments(warehouse: Warehouse, clients: DataFrame) -> DataFrame:
    """Assign each client the ``segment`` of the nearest saved centroid, or null if the model is empty."""
    distances: dict[int, Column] = defaultdict(lambda: F.lit(0.0))
    for segment, name, coordinate, mean, stddev, _ in sorted(
        warehouse.read(MODEL).collect()
    ):
        distances[segment] += (_standardise(name, mean, stddev) - coordinate) ** 2
    if not distances:
        return clients.withColumn("segment", F.lit(None).cast("int"))
    candidates = [
        F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        for segment, distance in distances.items()
    ]
    return clients.withColumn("segment", F.array_min(F.array(*candidates))["segment"])


def segment_clients(warehouse: Warehouse, aum_df: DataFrame) -> DataFrame:
    """Fit and save the segmentation model, and return each client's features and segment."""
    clients = materialize(build_portfolio_features(aum_df))
    fit_segments(warehouse, clients)
    return assign_segments(warehouse, clients)


def _standardise(feature: str, mean: float, stddev: float) -> Column:
    return (F.col(feature) - mean) / stddev if stddev > MIN_STDDEV else F.lit(0.0)

"""Unsupervised anomaly detection for holdings, to surface error types that have not been labelled yet.

Each holding is compared on a log scale with other holdings of the same security, client and peer group
(clients of the same advisor). Groups with too few rows fall back to the next broader group, up to the
firm-wide baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyward.functions.values import finite_or_null, nulls_last
from tallyward.learning.common import MEDIAN_ACCURACY, unit_cost
from tallyward.operators.ordering import with_row_number
from tallyward.operators.skew import lookup_join
from tallyward.session import run_in_parallel
from tallyward.sources.scratch import materialize

HOLDING_COLUMNS = (
    "holding_id",
    "client_id",
    "ticker",
    "as_of_date",
    "quantity",
    "market_value_cad",
)

# Maps each reason code to the moments column used as the baseline for a holding's value.
CLIENT_REASONS = {"value_for_client": "own", "value_for_peers": "peers"}
# Maps each reason code to the feature compared within a security.
SECURITY_REASONS = {
    "cost_for_security": "log_cost",
    "price_for_security": "log_price",
    "quantity_for_security": "log_shares",
}

MIN_GROUP_ROWS = 5
# Lower bounds on the spread, so small deviations in low-variance groups do not produce extreme z-scores.
MIN_SPREAD = 0.25
MIN_VALUE_SPREAD = 0.75
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def anomaly_scores(fact: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each holding with its ``anomaly_score``, top contributing ``reason`` and ``anomaly_rank``.

    The score is the L2 norm of the holding's z-scores. Holdings with no computable z-scores get a score
    of zero and a null reason.
    """
    holdings = materialize(fact.select(*HOLDING_COLUMNS, "book_value", "close_price"))
    features_df = _with_log_features(holdings)
    stat_exprs = [
        (feature, *stat)
        for feature in SECURITY_REASONS.values()
        for stat in _robust_stats(feature).items()
    ]
    global_stats = features_df.agg(
        _moments().alias("moments"), *[stat.alias(name) for _, name, stat in stat_exprs]
    ).first()
    security_stats = features_df.groupBy("ticker").agg(
        *[
            F.when(F.count(feature) >= MIN_GROUP_ROWS, stat).alias(name)
            for feature, name, stat in stat_exprs
        ]
    )
    client_stats, security_stats = run_in_parallel(
        fact.sparkSession,
        materialize,
        [_compute_client_baselines(features_df, clients), security_stats],
    )
    global_moments = F.struct(
        *[
            F.lit(moment or 0.0).alias(name)
            for name, moment in global_stats.moments.asDict().items()
        ]
    )
    with_client_stats = (
        _with_log_features(lookup_join(holdings, client_stats, ["client_id"]))
        .withColumn("peers", _moments_with_fallback(F.col("peers"), global_moments))
        .withColumn("own", _moments_with_fallback(F.col("own"), F.col("peers")))
    )
    client_z_scores = {
        reason: _leave_one_out_z_score(F.col(moments))
        for reason, moments in CLIENT_REASONS.items()
    }
    # Reduce the client and peer moments to two z-scores before the next shuffle.
    with_client_scores = with_client_stats.withColumns(client_z_scores).select(
        *holdings.columns, *client_z_scores
    )
    with_security_stats = _with_log_features(
        lookup_join(with_client_scores, security_stats, ["ticker"], keys_from=holdings)
    )
    z_scores = {
        **{reason: F.col(reason) for reason in CLIENT_REASONS},
        **{
            reason: _robust_z_score(feature, global_stats)
            for reason, feature in SECURITY_REASONS.items()
        },
    }

    abs_z_scores = with_security_stats.select(
        *HOLDING_COLUMNS,
        *[F.coalesce(F.abs(z), F.lit(0.0)).alias(name) for name, z in z_scores.items()],
    )
    max_z_score = F.nullif(F.greatest(*z_scores), F.lit(0.0))
    scored_df = abs_z_scores.select(
        *HOLDING_COLUMNS,
        F.sqrt(sum(F.col(name) * F.col(name) for name in z_scores)).alias(
            "anomaly_score"
        ),
        F.coalesce(
            *[F.when(F.col(name) == max_z_score, name) for name in z_scores]
        ).alias("reason"),
    )
    return with_row_number(
        scored_df,
        [F.desc("anomaly_score"), *nulls_last(HOLDING_COLUMNS)],
        "anomaly_rank",
    )


def _with_log_features(holdings: DataFrame) -> DataFrame:
    """Add log-scaled features. They compress poorly, so they are recomputed rather than stored and shuffled."""
    return holdings.withColumns(
        {
            "log_cost": F.log(unit_cost()),
            "log_price": _log_magnitude(F.col("close_price")),
            "log_shares": _log_magnitude(F.col("quantity").cast("double")),
            "log_value": _log_magnitude(F.col("market_value_cad")),
        }
    )


def _log_magnitude(value: Column) -> Column:
    return F.log(F.abs(finite_or_null(value)))


def _robust_stats(feature: str) -> dict[str, Column]:
    """Return aggregate expressions for a group's median and IQR-based spread.

    Deriving these per holding would make the generated code too large to compile.
    """
    quartiles = F.percentile_approx(feature, [0.25, 0.5, 0.75], MEDIAN_ACCURACY)
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(MIN_SPREAD)
    )
    return {f"{feature}_median": quartiles[1], f"{feature}_spread": spread}


def _moments() -> Column:
    value = F.col("log_value")
    return F.struct(
        F.count(value).alias("rows"),
        F.sum(value).alias("sum"),
        F.sum(value * value).alias("squares"),
    )


def _moments_with_fallback(moments: Column, fallback: Column) -> Column:
    return F.when(moments["rows"] >= MIN_GROUP_ROWS, moments).otherwise(fallback)


def _robust_z_score(feature: str, global_stats: Row) -> Column:
    median, spread = (
        F.coalesce(name, F.lit(global_stats[name])) for name in _robust_stats(feature)
    )
    return (F.col(feature) - median) / spread


def _compute_client_baselines(features_df: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute log-value moments for each client (``own``) and for all clients of its advisor (``peers``).

    Moments are additive, so advisor moments are rolled up from client moments without rescanning the holdings.
    """
    client_moments = _moments().alias("own")
    peer_moments = F.struct(
        *[F.sum(f"own.{name}").alias(name) for name in ("rows", "sum", "squares")]
    ).alias("peers")
    client_advisors = clients.select("client_id", "advisor_id")
    client_stats = materialize(
        features_df.groupBy("client_id")
        .agg(client_moments)
        .join(client_advisors, "client_id", "left")
    )
    return lookup_join(
        client_stats,
        client_stats.groupBy("advisor_id").agg(peer_moments),
        ["advisor_id"],
    ).drop("advisor_id")


def _leave_one_out_z_score(moments: Column) -> Column:
    """Compute a z-score with the holding excluded from its baseline, to avoid masking outliers in small groups."""
    value = F.col("log_value")
    num_others = F.nullif(moments["rows"] - 1, F.lit(0))
    mean = (moments["sum"] - value) / num_others
    variance = (moments["squares"] - value * value) / num_others - mean * mean
    return (value - mean) / F.sqrt(F.greatest(variance, F.lit(MIN_VALUE_SPREAD**2)))

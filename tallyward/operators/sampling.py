"""Deterministic hash-based sampling, unaffected by partitioning and task retries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.values import nulls_last
from tallyward.sources.scratch import materialize

DEFAULT_SEED = 20260919

_HASH_BUCKETS = 1_000_000
_MD5_VALUES = 16**32
# Expected ratio of prefiltered candidate keys to the requested sample size.
_OVERSAMPLING_FACTOR = 20


def sample_exact(
    df: DataFrame,
    key_col: str,
    k: int,
    *,
    label: str,
    seed: int = DEFAULT_SEED,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Sample ``k`` rows without replacement, or all rows if there are fewer, numbered by ``pick_no``.

    Rows are ordered by the MD5 of ``seed:label:key``, so samples with different labels are
    independent and a smaller sample is a prefix of a larger one. Rows with a null key are never sampled.
    """
    order_by = nulls_last(["_draw", *(ties or [key_col])])
    hashed = df.withColumn("_draw", _sampling_hash(seed, F.lit(label), key_col))

    def select_sample(is_candidate: Column) -> DataFrame:
        top_k = hashed.filter(is_candidate).orderBy(*order_by).limit(k)
        return top_k.select(
            F.row_number().over(Window.orderBy(*order_by)).alias("pick_no"), *df.columns
        )

    return _sample_with_hash_prefilter(select_sample, k, df.count())


def sample_distinct_keys(
    df: DataFrame, key: Column, counts: Mapping[str, int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``counts[label]`` distinct non-null keys per label, returning ``label``, ``key`` and ``pick_no``.

    Keys are ordered as in ``sample_exact``. All labels share one scan.
    """
    labels = [
        F.struct(F.lit(label).alias("label"), F.lit(count).alias("wanted"))
        for label, count in counts.items()
    ]
    keys = df.select(key.alias("key")).select("key", F.inline(F.array(*labels)))
    hashed = keys.withColumn("_draw", _sampling_hash(seed, F.col("label"), "key"))
    sample_rank = F.row_number().over(
        Window.partitionBy("label").orderBy("_draw", "key")
    )

    def select_sample(is_candidate: Column) -> DataFrame:
        ranked = (
            hashed.filter(is_candidate).distinct().withColumn("pick_no", sample_rank)
        )
        return ranked.filter(F.col("pick_no") <= F.col("wanted")).select(
            "label", "key", "pick_no"
        )

    return _sample_with_hash_prefilter(select_sample, sum(counts.values()), df.count())


def sample_file_rows(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row of a Parquet scan with probability ``fraction``; duplicates are sampled independently.

    For a given seed, selection depends only on the file name and row index, not on how Spark splits the files.
    """
    metadata: Column = df.metadataColumn("_metadata")
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), metadata["file_name"], metadata["row_index"]),
        F.lit(_HASH_BUCKETS),
    )
    return df.filter(bucket < round(fraction * _HASH_BUCKETS))


def _sample_with_hash_prefilter(
    select_sample: Callable[[Column], DataFrame], sample_size: int, total_rows: int
) -> DataFrame:
    """Run ``select_sample`` on the lowest hashes only, so that few rows are sorted or shuffled.

    Hashes are uniform, so the threshold can be estimated from ``total_rows``. If null or duplicate keys leave
    too few candidates, the threshold is raised and the scan repeated. The result never depends on the threshold.
    """
    threshold = _MD5_VALUES * max(1, sample_size) // max(1, total_rows)
    while True:
        threshold = min(threshold * _OVERSAMPLING_FACTOR, _MD5_VALUES)
        sample = materialize(select_sample(F.col("_draw") <= f"{threshold - 1:032x}"))
        if threshold == _MD5_VALUES or sample.count() == sample_size:
            return sample


def _sampling_hash(seed: int, label: Column, key_col: str) -> Column:
    return F.md5(
        F.concat(F.lit(f"{seed}:"), label, F.lit(":"), F.col(key_col).cast("string"))
    )

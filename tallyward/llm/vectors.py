"""Shared vector search utilities for reading vectors, sizing shards and ranking results."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.llm.batches import concat_ranges, run_starts
from tallyward.sources.scratch import materialize

# Limits on vector components per shard and on scores held in memory per task: 32 MiB of doubles each.
SHARD_COMPONENTS = 1 << 22
BLOCK_SCORES = 1 << 22


def is_finite(vector: Column | str) -> Column:
    """Return true if the vector is non-null and all components are finite. Spark orders NaN above infinity."""
    return F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``row`` id that distinguishes duplicates and is stable once written."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


def get_vector_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    num_vectors, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return num_vectors, width or 0


def rows_per_shard(spark: SparkSession, num_vectors: int, width: int) -> int:
    """Return the largest shard size that fits in task memory while still using all cores."""
    return max(
        1,
        min(
            SHARD_COMPONENTS // max(width, 16),
            math.ceil(num_vectors / spark.sparkContext.defaultParallelism),
        ),
    )


def to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width``. Padding does not affect inner products."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    row_idx = np.repeat(np.arange(len(vectors)), lengths)
    col_idx = concat_ranges(0, lengths)
    in_bounds = col_idx < width
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def iter_query_batches(
    queries: pa.RecordBatch, num_entries: int
) -> Iterator[pa.RecordBatch]:
    """Split queries into batches whose score matrix against ``num_entries`` rows fits within ``BLOCK_SCORES``."""
    batch_size = max(1, BLOCK_SCORES // num_entries)
    return (
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    )


def kth_highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th highest score in each row, or the lowest if there are fewer than k."""
    kth_idx = max(scores.shape[1] - k, 0)
    return np.partition(scores, kth_idx, axis=1)[:, kth_idx]


def top_k_indices(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's k highest scores, breaking ties by ascending id."""
    order = np.lexsort((ids, -scores, query_idx))
    counts = np.diff(run_starts(query_idx[order]), append=len(order))
    return order[concat_ranges(0, counts) < k]


def merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-shard results into the top k per query ``row``. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )

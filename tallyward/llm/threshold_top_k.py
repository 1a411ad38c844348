"""Exact top-k search by integer inner product, using the three-phase uniform threshold (TPUT) algorithm.

A score is the sum of m partial scores, one per vector slice, and each slice ranks the rows in its own score
list (Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks", 2004).

1. Gather the top entries of every shard's lists. Their k-th best total is a lower bound (``floor``) on the true k-th.
2. Send the threshold floor / m to every shard. A row that meets the lower bound meets the threshold in at least one
   list, so it is sufficient to collect entries at or above the threshold, which also bounds all unreported scores.
3. Compute the missing partial scores exactly for the candidates that remain after pruning by those bounds.

All slices of a row are in the same shard, so candidates are resolved locally. Regardless of how many duplicates
tie for the top score, a shard emits at most k rows per query, and most shards emit none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm.batches import Columns
from tallyward.llm.shards import probe_shards
from tallyward.llm.vectors import (
    to_padded_matrix,
    top_k_indices,
    is_finite,
    materialize_with_row_ids,
    iter_query_batches,
    merge_top_k,
    rows_per_shard,
    get_vector_shape,
)

NUM_SLICES = 2
# Fetching more than k entries per list is cheap and tightens the lower bound, so far fewer entries pass the threshold.
HEAD_FACTOR = 4

# Inner products cannot overflow 64 bits while squared norms stay below this limit.
_SQUARED_LENGTH_LIMIT = 1 << 62
_NO_LOWER_BOUND = -_SQUARED_LENGTH_LIMIT
_MISSING_SCORE = np.iinfo(np.int64).min


def quantize(vector: str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x) in double precision. Return null unless all are finite."""
    return F.when(
        is_finite(vector),
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    slices: int = NUM_SLICES,
) -> DataFrame:
    """Return up to k top-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors must contain integers. Ties are broken by ascending id, and rows with the query's id are excluded.
    Duplicate rows count separately, both as candidates and as queries. Shorter vectors are zero-padded. A row is
    dropped if its id, vector or any component is null, or if its squared norm is at least 2^62, where scores could
    overflow. Other columns are ignored, and empty input returns no rows.
    """
    entries = materialize_with_row_ids(_select_valid_vectors(vectors, key, vector))
    valid_queries = materialize_with_row_ids(
        _select_valid_vectors(queries, key, vector)
    )
    num_vectors, width = get_vector_shape(entries)
    num_shards = max(
        1,
        math.ceil(
            num_vectors / rows_per_shard(vectors.sparkSession, num_vectors, width)
        ),
    )
    sharded = entries.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(num_shards)))
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    load_shard = partial(ScoreLists, width=width, slices=slices, k=k)

    top_scores = probe_shards(
        sharded,
        valid_queries.withColumn("shard", shard_ids),
        "row long, score long",
        lambda batch: load_shard(batch).gather_heads,
    )
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score")))
    lower_bounds = (
        top_scores.withColumn("place", rank)
        .filter(F.col("place") == k)
        .select("row", F.col("score").alias("floor"))
    )

    bounded_queries = valid_queries.join(lower_bounds, "row", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(_NO_LOWER_BOUND))
    )
    schema = "row long, query_id long, vec_id long, score long"
    candidates = probe_shards(
        sharded,
        bounded_queries.withColumn("shard", shard_ids),
        schema,
        lambda batch: load_shard(batch).answer,
    )
    return merge_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


class ScoreLists:
    """The vectors of one shard, split into slices for partial scoring.

    A (query, row) pair is identified by its flat index in the queries-by-rows matrix. ``partials`` has one row
    per slice and one column per pair, with ``_MISSING_SCORE`` where that slice's list has not reported the pair.
    """

    def __init__(
        self, entries: pa.RecordBatch, width: int, slices: int, k: int
    ) -> None:
        self.ids = entries["id"].to_numpy()
        self.width = width
        self.k = k
        self.slices = np.array_split(
            to_padded_matrix(entries["vector"], width), slices, axis=1
        )

    def gather_heads(self, probes: pa.RecordBatch) -> Iterator[Columns]:
        """Phase 1: yield each query's k best totals among the top entries of each list.

        Partial scores can be negative, so a partial sum is not a lower bound and totals are computed exactly.
        """
        depth = min(HEAD_FACTOR * self.k, len(self.ids))
        for batch in iter_query_batches(probes, len(self.ids)):
            query_offsets = np.arange(len(batch))[:, None] * len(self.ids)
            slice_results = []
            for scores in self._lists(batch):
                top_pairs = (
                    query_offsets + np.argpartition(scores, -depth, axis=1)[:, -depth:]
                ).ravel()
                top_pairs = top_pairs[scores.take(top_pairs) != _MISSING_SCORE]
                slice_results.append((top_pairs, scores.take(top_pairs)))
            pairs, partials = _merge_partial_scores(slice_results)
            query_idx, _, totals = self._best(
                pairs, self.resolve(batch, pairs, partials)
            )
            yield [batch["row"].take(query_idx), totals]

    def answer(self, probes: pa.RecordBatch) -> Iterator[Columns]:
        """Run phases 2 and 3 for queries whose lower bound is in the ``floor`` column."""
        for batch in iter_query_batches(probes, len(self.ids)):
            pairs, partials = self.collect(batch)
            query_idx, entry_idx, totals = self._best(
                pairs, self.resolve(batch, pairs, partials)
            )
            meets_bound = totals >= batch["floor"].to_numpy()[query_idx]
            query_idx = query_idx[meets_bound]
            yield [
                batch["row"].take(query_idx),
                batch["id"].take(query_idx),
                self.ids[entry_idx[meets_bound]],
                totals[meets_bound],
            ]

    def collect(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Phase 2: collect pairs that meet the threshold in any list, pruning those that cannot meet the lower bound."""
        lower_bounds = batch["floor"].to_numpy().copy()
        thresholds = -(-lower_bounds // len(self.slices))
        slice_results = []
        for scores in self._lists(batch):
            slice_pairs = np.flatnonzero(scores >= thresholds[:, None])
            slice_results.append((slice_pairs, scores.take(slice_pairs)))
        pairs, partials = _merge_partial_scores(slice_results)
        query_idx = pairs // len(self.ids)
        has_score = partials != _MISSING_SCORE
        upper_bounds = np.where(has_score, partials, thresholds[query_idx] - 1).sum(
            axis=0
        )

        # Pairs reported by every list have exact totals, so the k-th best of them may tighten the lower bound.
        is_exact = has_score.all(axis=0)
        top_query_idx, _, totals = self._best(pairs[is_exact], upper_bounds[is_exact])
        is_kth = (
            np.arange(len(top_query_idx))
            - np.searchsorted(top_query_idx, top_query_idx)
            == self.k - 1
        )
        np.maximum.at(lower_bounds, top_query_idx[is_kth], totals[is_kth])
        is_candidate = upper_bounds >= lower_bounds[query_idx]
        return pairs[is_candidate], partials[:, is_candidate]

    def resolve(
        self, batch: pa.RecordBatch, pairs: np.ndarray, partials: np.ndarray
    ) -> np.ndarray:
        """Phase 3: fill in the missing partial scores in place and return the exact totals."""
        for slice_scores, queries, vectors in zip(
            partials, self._query_slices(batch), self.slices
        ):
            missing = np.flatnonzero(slice_scores == _MISSING_SCORE)
            query_idx, entry_idx = np.divmod(pairs[missing], len(self.ids))
            slice_scores[missing] = sum(
                left[query_idx] * right[entry_idx]
                for left, right in zip(queries.T, vectors.T)
            )
        return partials.sum(axis=0)

    def _lists(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the partial score matrix for each slice, with self-matches masked out."""
        is_self_match = batch["id"].to_numpy()[:, None] == self.ids
        for queries, vectors in zip(self._query_slices(batch), self.slices):
            scores = _inner_products(queries, vectors)
            scores[is_self_match] = _MISSING_SCORE
            yield scores

    def _query_slices(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        return np.array_split(
            to_padded_matrix(batch["vector"], self.width), len(self.slices), axis=1
        )

    def _best(
        self, pairs: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, entry_idx = np.divmod(pairs, len(self.ids))
        top_idx = top_k_indices(query_idx, self.ids[entry_idx], totals, self.k)
        return query_idx[top_idx], entry_idx[top_idx], totals[top_idx]


def _merge_partial_scores(
    slice_results: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs reported by any slice and their partial score matrix."""
    pairs, pair_idx = np.unique(
        np.concatenate([slice_pairs for slice_pairs, _ in slice_results]),
        return_inverse=True,
    )
    slice_idx = np.repeat(
        np.arange(len(slice_results)),
        [len(slice_pairs) for slice_pairs, _ in slice_results],
    )
    partials = np.full((len(slice_results), len(pairs)), _MISSING_SCORE)
    partials[slice_idx, pair_idx] = np.concatenate(
        [scores for _, scores in slice_results]
    )
    return pairs, partials


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Use doubles when safe: they are much faster and exact for integers below 2^53."""
    max_magnitude = (
        int(np.abs(queries).max(initial=0))
        * int(np.abs(vectors).max(initial=0))
        * queries.shape[1]
    )
    if max_magnitude < 1 << 53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    return vectors.filter(
        F.col("id").isNotNull() & (squared_norm < _SQUARED_LENGTH_LIMIT)
    )

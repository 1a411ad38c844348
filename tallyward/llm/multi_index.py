"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the vector's cell. The
distance from a query to a cell (the negated inner product) is the sum of the two subvector distances, so a heap can
enumerate cells by increasing distance without scanning them all. Entries in the nearest cells are reranked using
their original vectors. See Babenko and Lempitsky, "The Inverted Multi-Index" (2012).

Vectors are excluded if they are null or zero, contain a null or non-finite component, or have a null id. Shorter
vectors are zero-padded. Other input columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    with_computed_columns,
)
from tallyward.llm.shards import probe_shards
from tallyward.llm.vectors import (
    BLOCK_SCORES,
    to_padded_matrix,
    top_k_indices,
    is_finite,
    kth_highest,
    materialize_with_row_ids,
    iter_query_batches,
    merge_top_k,
    rows_per_shard,
    get_vector_shape,
)

ENTRIES_PER_CELL = 8
# These cap the codebook training sample at 65,536 vectors and the broadcast table of cell sizes at 8 MiB.
MAX_CENTROIDS = 1024
SAMPLE_PER_CENTROID = 64
TRAINING_ITERATIONS = 20

TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 200

_MAX_ROUTED_CELLS = 1 << 18


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the two vector halves. Cell ``i * size + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def size(self) -> int:
        return len(self.first)

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(
            first, self.first
        ) * self.size + _find_nearest_centroids(second, self.second)

    def cells_by_distance(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. A heap tracks the frontier in the grid of sorted subvector distances."""
        half_dists = [
            -(codebook @ half)
            for codebook, half in zip(
                (self.first, self.second), np.array_split(query, 2)
            )
        ]
        row_dists, column_dists = (
            np.sort(distances).tolist() for distances in half_dists
        )
        rows, columns = (
            np.argsort(distances, kind="stable").tolist() for distances in half_dists
        )
        size = self.size
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * size + columns[j]
            if j + 1 < size:
                heapq.heappush(frontier, (row_dists[i] + column_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < size:
                heapq.heappush(frontier, (row_dists[i + 1] + column_dists[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """A sharded inverted multi-index. ``entries`` holds every vector with its ``cell`` and ``shard``.

    Entries are range-partitioned by cell into shards of about ``shard_rows`` rows. Small cells therefore share a
    shard, while a cell with a third of all vectors spans a third of all shards.
    """

    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_rows: int
    entries: DataFrame


@dataclass(frozen=True)
class Calibration:
    """The number of non-empty cells to probe per query, and the recall measured against brute-force search."""

    probes: int
    recall: float


def build_index(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", seed: int = 0
) -> MultiIndex:
    """Index all valid vectors, training the codebooks on ``SAMPLE_PER_CENTROID`` vectors per centroid."""
    spark = vectors.sparkSession
    valid_vectors = _select_valid_vectors(vectors, key, vector)
    count, width = get_vector_shape(valid_vectors)
    size = min(max(math.isqrt(count // ENTRIES_PER_CELL), 1), MAX_CENTROIDS)
    sample = (
        _sample_by_hash(valid_vectors, count, size * SAMPLE_PER_CENTROID, seed)
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = Codebooks(
        *(
            _fit_centroids(half, size)
            for half in np.array_split(to_padded_matrix(sample, width), 2, axis=1)
        )
    )

    codebooks_bc = spark.sparkContext.broadcast(codebooks)
    assigned = materialize_with_row_ids(
        with_computed_columns(
            valid_vectors,
            F.col("vector"),
            "cell int",
            lambda batch: [codebooks_bc.value.cells_of(to_padded_matrix(batch, width))],
        )
    )
    cell_counts = assigned.groupBy("cell").count().toArrow()
    cells = cell_counts["cell"].to_numpy()
    cell_sizes = np.zeros(size * size, np.int64)
    cell_sizes[cells] = cell_counts["count"].to_numpy()
    cell_ranges = spark.createDataFrame(
        cell_counts.append_column(
            "start", pa.array(lengths_to_offsets(cell_sizes)[cells])
        )
    )

    shard_rows = rows_per_shard(spark, count, width)
    shard = F.floor(
        (F.col("start") + F.pmod(F.xxhash64("row"), F.col("count"))) / shard_rows
    )
    entries = assigned.join(F.broadcast(cell_ranges), "cell").select(
        "id", "vector", "cell", shard.alias("shard")
    )
    return MultiIndex(codebooks, cell_sizes, shard_rows, entries)


def calibrate(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    *,
    sample_size: int = CALIBRATION_QUERIES,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Calibration:
    """Find the fewest probes that reach ``recall``, measured against exhaustive search on ``sample_size`` queries."""
    valid_queries = _select_valid_vectors(queries, key, vector)
    sampled = materialize_with_row_ids(
        _sample_by_hash(valid_queries, valid_queries.count(), sample_size, seed=1)
    )
    true_cells = (
        _search(index, sampled, k, len(index.cell_sizes))
        .groupBy("row")
        .agg(F.collect_list("cell").alias("cells"))
    )
    ground_truth = true_cells.join(sampled, "row").toArrow()
    if not len(ground_truth):
        return Calibration(1, 1.0)
    depths = []
    for query, target_cells in zip(
        to_padded_matrix(
            ground_truth["vector"].combine_chunks(), index.codebooks.width
        ),
        ground_truth["cells"],
    ):
        depths.extend(_compute_probe_depths(index, query, target_cells.as_py()))
    probes = int(np.quantile(depths, recall, method="higher"))
    return Calibration(probes, float(np.mean(np.array(depths) <= probes)))


def find_nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the top k entries from each query's ``probes`` nearest cells.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the double-precision inner
    product of the original vectors, with ties broken by the smaller id. Entries with the query's own id are excluded.
    Additional cells are probed until there are more than k candidate entries. Neither entries nor queries are
    deduplicated. An empty index or query table returns no rows.
    """
    neighbours = _search(
        index,
        materialize_with_row_ids(_select_valid_vectors(queries, key, vector)),
        k,
        probes,
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def _search(index: MultiIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    spark = queries.sparkSession
    router_bc = spark.sparkContext.broadcast(
        _Router(index.codebooks, index.cell_sizes, index.shard_rows)
    )
    routed = map_batches(
        # Repartition explicitly: query rows are small, but cell traversal is CPU-intensive.
        queries.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "row"),
        "row long, id long, vector array<double>, shard long, cells array<int>",
        lambda batches: router_bc.value.route(batches, k, probes),
    )
    schema = "row long, query_id long, vec_id long, cell int, score double"
    width = index.codebooks.width
    return merge_top_k(
        probe_shards(
            index.entries,
            routed,
            schema,
            lambda entries: _Shard(entries, width, k).rerank,
        ),
        k,
    )


class _Router:
    """Fans a query out to one row per shard that contains any of its nearest cells."""

    def __init__(
        self, codebooks: Codebooks, cell_sizes: np.ndarray, shard_rows: int
    ) -> None:
        self.codebooks = codebooks
        self.offsets = lengths_to_offsets(cell_sizes)
        self.shard_rows = shard_rows

    def route(
        self, batches: Iterator[pa.RecordBatch], k: int, probes: int
    ) -> Iterator[Columns]:
        sizes = np.diff(self.offsets).tolist()
        step = max(1, _MAX_ROUTED_CELLS // max(probes, k))
        for batch in batches:
            for start in range(0, len(batch), step):
                queries = batch[start : start + step]
                matrix = to_padded_matrix(queries["vector"], self.codebooks.width)
                yield self._by_shard(
                    queries,
                    [self._nearest_cells(query, sizes, k, probes) for query in matrix],
                )

    def _nearest_cells(
        self, query: np.ndarray, sizes: list[int], k: int, probes: int
    ) -> np.ndarray:
        cells, num_entries = [], 0
        for cell in filter(sizes.__getitem__, self.codebooks.cells_by_distance(query)):
            cells.append(cell)
            num_entries += sizes[cell]
            if len(cells) >= probes and num_entries > k:
                break
        return np.sort(np.array(cells, np.int64))

    def _by_shard(
        self, queries: pa.RecordBatch, probed_cells: list[np.ndarray]
    ) -> Columns:
        cells = np.concatenate(probed_cells)
        first_shards = self.offsets[cells] // self.shard_rows
        shard_counts = (
            (self.offsets[cells + 1] - 1) // self.shard_rows - first_shards + 1
        )
        query_idx = np.repeat(
            np.arange(len(queries)), [len(cell_ids) for cell_ids in probed_cells]
        ).repeat(shard_counts)
        shards = concat_ranges(first_shards, shard_counts)
        starts = np.union1d(run_starts(query_idx), run_starts(shards))
        rows = queries.take(query_idx[starts])
        cells_per_shard = to_list_array(
            cells.repeat(shard_counts), np.diff(starts, append=len(shards))
        )
        return [
            rows["row"],
            rows["id"],
            rows["vector"],
            shards[starts],
            cells_per_shard,
        ]


class _Shard:
    """The inverted lists of one shard, stored as entries sorted by cell."""

    def __init__(self, entries: pa.RecordBatch, width: int, k: int) -> None:
        entries = entries.sort_by("cell")
        self.ids = entries["id"].to_numpy()
        self.cells = entries["cell"].to_numpy()
        self.vectors = to_padded_matrix(entries["vector"], width)
        self.k = k
        self.rounding = (
            4 * width * np.finfo(float).eps * np.linalg.norm(self.vectors, axis=1).max()
        )

    def rerank(self, probes: pa.RecordBatch) -> Iterator[Columns]:
        for batch in iter_query_batches(probes, len(self.ids)):
            queries = to_padded_matrix(batch["vector"], self.vectors.shape[1])
            scores = self._scan_lists(queries, batch["cells"])
            scores[batch["id"].to_numpy()[:, None] == self.ids] = -np.inf

            # Rounding error in a matrix product varies by position, so duplicate vectors may not tie. Rescore all
            # candidates within rounding tolerance of the top k, summing in component order.
            cutoffs = kth_highest(scores, self.k) - self.rounding * np.linalg.norm(
                queries, axis=1
            )
            query_idx, entry_idx = np.nonzero(
                (scores >= cutoffs[:, None]) & (scores > -np.inf)
            )
            exact_scores = sum(
                left[query_idx] * right[entry_idx]
                for left, right in zip(queries.T, self.vectors.T)
            )
            top_k = top_k_indices(query_idx, self.ids[entry_idx], exact_scores, self.k)
            query_idx, entry_idx = query_idx[top_k], entry_idx[top_k]
            yield [
                batch["row"].take(query_idx),
                batch["id"].take(query_idx),
                self.ids[entry_idx],
                self.cells[entry_idx],
                exact_scores[top_k],
            ]

    def _scan_lists(
        self, queries: np.ndarray, probed_cells: pa.ListArray
    ) -> np.ndarray:
        """Score each cell's entries against the queries that probe it. All other pairs score ``-inf``."""
        cells = probed_cells.flatten().to_numpy()
        order = np.argsort(cells)
        cells, query_idx = (
            cells[order],
            np.repeat(np.arange(len(queries)), probed_cells.value_lengths().to_numpy())[
                order
            ],
        )
        starts = run_starts(cells)
        list_starts, list_ends = (
            np.searchsorted(self.cells, cells[starts], side).tolist()
            for side in ("left", "right")
        )
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        for (start, stop), list_start, list_end in zip(
            pairwise([*starts.tolist(), len(cells)]), list_starts, list_ends
        ):
            cell_query_idx = query_idx[start:stop]
            scores[cell_query_idx, list_start:list_end] = (
                queries[cell_query_idx] @ self.vectors[list_start:list_end].T
            )
        return scores


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    projected = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    return projected.filter(
        F.col("id").isNotNull()
        & is_finite("vector")
        & F.exists("vector", lambda value: value != 0)
    )


def _sample_by_hash(
    df: DataFrame, row_count: int, sample_size: int, seed: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the smallest hashes. A loose pre-filter avoids sorting all rows."""
    row_hash = F.xxhash64(F.lit(seed), "id", "vector")
    candidates = df.filter(
        (row_hash / 2.0**64 + 0.5) * row_count <= 2 * sample_size + 100
    )
    return candidates.orderBy(row_hash).limit(sample_size)


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's k-means, initialised from the first distinct points of the randomly ordered input.

    Poor centroids increase the number of probes needed but do not limit recall.
    """
    if not len(points):
        return np.zeros((num_centroids, points.shape[1]))
    distinct_idx = np.sort(np.unique(points, axis=0, return_index=True)[1])
    centroids = points[np.resize(distinct_idx, num_centroids)]
    for _ in range(TRAINING_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        counts = np.bincount(labels, minlength=num_centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        centroids = np.where(
            counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids
        )
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, len(points) * len(centroids) // BLOCK_SCORES + 1)
    return np.concatenate(
        [(half_squared_norms - block @ centroids.T).argmin(axis=1) for block in blocks]
    )


def _compute_probe_depths(
    index: MultiIndex, query: np.ndarray, target_cells: list[int]
) -> list[int]:
    """Return the number of non-empty cells that must be probed to reach each of ``target_cells``."""
    remaining, depth_by_cell = set(target_cells), {}
    for depth, cell in enumerate(
        filter(index.cell_sizes.item, index.codebooks.cells_by_distance(query)), start=1
    ):
        if cell in remaining:
            depth_by_cell[cell] = depth
            remaining.remove(cell)
            if not remaining:
                break
    return [depth_by_cell[cell] for cell in target_cells]

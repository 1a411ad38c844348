"""Detect near-duplicate documents by the weighted Jaccard similarity of their word shingles.

BagMinHash signatures are split into LSH bands, and texts that match in a band share a bucket. Every edge is verified
against the exact shingle multisets, and clusters are the connected components of the resulting graph. Buckets can be
arbitrarily large, because their pairs are never enumerated:

1. Deduplicate identical texts into a single node.
2. Compare each text with one leader, the one it shares the most buckets with. This clusters most duplicates.
3. Prune texts that have too many shingles found in no other cluster.
4. Partition the remaining texts into bounded-size blocks. Each text probes the blocks that hold texts from its buckets.

Steps 2 to 4 never miss a match between texts that share a bucket. With the default bands, the false negative rate
for a pair with similarity exactly 0.8 is three in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.bag_minhash import ShingleBags, compute_band_keys, compute_signatures
from tallyward.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    concat_ranges,
    slices,
    with_computed_columns,
)
from tallyward.llm.columns import digest, pack_row, sanitize_text, unpack_row
from tallyward.llm.shards import probe_shards
from tallyward.operators.graph import connected_components
from tallyward.operators.skew import detect_hot_groups, lookup_join
from tallyward.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings. ``block_shingles`` controls memory use per task."""

    threshold: float = 0.8
    words_per_shingle: int = 5
    bands: int = 32
    band_size: int = 5
    block_shingles: int = 1 << 19

    def bags(self, texts: pa.Array) -> ShingleBags:
        return ShingleBags.of(texts, self.words_per_shingle)

    def holds(
        self, overlap: np.ndarray, size: np.ndarray | int, other_size: np.ndarray
    ) -> np.ndarray:
        return overlap / (size + other_size - overlap) >= self.threshold


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its ``key`` and ``class_id``, the smallest key in its cluster.

    Matching ignores case and the amount of whitespace. A text shorter than one shingle only matches texts with the
    same words, and null, empty and blank texts form one cluster. Rows are distinguished by text, so keys may be
    duplicated or null; ``class_id`` is null only if every key in the cluster is null. Other columns are ignored.
    Empty input returns no rows.
    """
    bucketed = _compute_lsh_buckets(docs, config, key, text)
    nodes = _build_nodes(bucketed)
    roots = _find_cluster_roots(docs, nodes, config, key, text)
    cluster_ids = lookup_join(
        roots, nodes.select("node", "id").toDF("root", "class_id"), ["root"]
    )
    clusters = nodes.join(cluster_ids, "node", "left").select(
        "digest", F.coalesce("class_id", "id").alias("class_id")
    )
    clustered_docs = lookup_join(
        bucketed.select("id", "digest"), materialize(clusters), ["digest"]
    )
    return clustered_docs.select(F.col("id").alias(key), "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one row per cluster (see ``cluster_near_duplicates``), preserving all columns.

    Keeps the row with the smallest key (nulls last), breaking ties by the smallest text digest. Among rows with the
    same key and text, an arbitrary one is kept.
    """
    nodes = _build_nodes(_compute_lsh_buckets(docs, config, key, text))
    root_nodes = nodes.join(
        _find_cluster_roots(docs, nodes, config, key, text), "node", "left_anti"
    )
    root_keys = root_nodes.select(F.struct("id", "digest").alias("identity"))
    distinct_docs = pack_row(docs, identity=_document_key(key, text)).dropDuplicates(
        ["identity"]
    )
    return unpack_row(
        distinct_docs.join(root_keys, "identity", "left_semi"), docs.columns
    )


def _compute_lsh_buckets(
    docs: DataFrame, config: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return each row's ``id``, text ``digest``, shingle count (``size``) and LSH ``buckets``."""

    def hash_texts(texts: pa.Array) -> Columns:
        bags = config.bags(texts)
        band_keys = compute_band_keys(
            compute_signatures(bags, config.bands * config.band_size), config.bands
        )
        return [
            bags.sizes,
            to_list_array(band_keys.ravel(), np.full(len(band_keys), config.bands)),
        ]

    keyed_docs = docs.select(
        _document_key(key, text).alias("identity"), sanitize_text(text).alias("text")
    )
    bucketed = with_computed_columns(
        keyed_docs, F.col("text"), "size long, buckets array<long>", hash_texts
    )
    return materialize(bucketed.select("identity.*", "size", "buckets"))


def _build_nodes(bucketed: DataFrame) -> DataFrame:
    """Assign one ``node`` per distinct text, ordered by minimum ``id`` so a cluster's root has its smallest id."""
    distinct = bucketed.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.any_value("size").alias("size"),
        F.any_value("buckets").alias("buckets"),
    )
    ordered = distinct.orderBy(F.asc_nulls_last("id"), "digest")
    return materialize(ordered.withColumn("node", F.monotonically_increasing_id()))


def _find_cluster_roots(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its cluster."""
    members = _get_bucket_members(nodes)
    candidates = nodes.select(
        "node", "size", F.struct("id", "digest").alias("identity")
    ).join(_select_leaders(members), "node")
    keyed_docs = docs.select(
        _document_key(key, text).alias("identity"), sanitize_text(text).alias("text")
    )
    texts = materialize(
        keyed_docs.dropDuplicates(["identity"])
        .join(candidates, "identity")
        .drop("identity")
    )

    components = connected_components(_find_leader_edges(texts, config), "node", "root")
    clustered = (
        texts.drop("leader")
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    cross_edges = _find_cross_cluster_edges(
        members, _find_cross_cluster_candidates(clustered, config), config
    )
    return connected_components(components.unionByName(cross_edges), "node", "root")


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` and non-singleton ``bucket``, with the bucket's smallest node as ``leader``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("crowd"), F.min("node").alias("leader")
    )
    shared_buckets = materialize(buckets.filter(F.col("crowd") > 1).drop("crowd"))
    return materialize(lookup_join(members, shared_buckets, ["bucket"], "inner"))


def _select_leaders(members: DataFrame) -> DataFrame:
    """For each node, select the ``leader`` it shares the most buckets with, and its smallest leader as ``home``.

    A single bucket collision is usually a false positive, so a ``leader`` requires at least two.
    """
    collisions = members.groupBy("node", "leader").count()
    is_eligible = (F.col("count") > 1) & (F.col("leader") != F.col("node"))
    best_leader = F.min_by(
        "leader", F.when(is_eligible, F.struct(-F.col("count"), "leader"))
    )
    return collisions.groupBy("node").agg(
        best_leader.alias("leader"), F.min("leader").alias("home")
    )


def _find_leader_edges(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return an edge for each ``node`` that matches its leader, with the leader as ``root``."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slices(batch["text"]):
                pairs = batch[chunk]
                node_bags = config.bags(pairs["text"])
                leader_bags = config.bags(pairs["leader_text"])
                bag_pairs = zip(
                    node_bags.split(node_bags.occurrences()),
                    leader_bags.split(leader_bags.occurrences()),
                )
                overlaps = np.array(
                    [
                        len(np.intersect1d(left, right, assume_unique=True))
                        for left, right in bag_pairs
                    ]
                )
                matches = pairs.filter(
                    config.holds(overlaps, node_bags.sizes, leader_bags.sizes)
                )
                yield [matches["node"], matches["leader"]]

    leaders = texts.select("node", "size", "text").toDF(
        "leader", "leader_size", "leader_text"
    )
    pairs = lookup_join(texts.dropna(subset="leader"), leaders, ["leader"], "inner")
    pairs = pairs.filter(
        F.least("size", "leader_size") / F.greatest("size", "leader_size")
        >= config.threshold
    )
    return map_batches(pairs, "node long, root long", verify_pairs)


def _find_cross_cluster_candidates(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the texts that could match a text in another cluster.

    A match must share at least the threshold fraction of a text's shingles, which prunes the many documents that
    have one passage in common and little else. A shingle exclusive to one cluster is only counted against the
    smallest and largest nodes containing it. This needs just one aggregation and never prunes a true match.
    """

    def list_occurrences(batch: pa.Array) -> Columns:
        bags = config.bags(batch)
        return [to_list_array(bags.occurrences().view(np.int64), bags.sizes)]

    exclusive_counts = (
        with_computed_columns(
            texts, F.col("text"), "shingles array<long>", list_occurrences
        )
        .select("node", "root", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            (F.min("root") == F.max("root")).alias("is_private"),
            F.array(F.min("node"), F.max("node")).alias("nodes"),
        )
        .filter("is_private")
        .select(F.explode(F.array_distinct("nodes")).alias("node"))
        .groupBy("node")
        .count()
    )
    shared_ratio = (F.col("size") - F.coalesce("count", F.lit(0))) / F.col("size")
    return materialize(
        texts.join(exclusive_counts, "node", "left")
        .filter(shared_ratio >= config.threshold)
        .drop("count")
    )


def _find_cross_cluster_edges(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges to merge all clusters that have matching texts in a shared bucket.

    Any partitioning into blocks is correct, but partitioning by ``home`` co-locates similar texts and reduces the
    number of probes. A block with too many probes for one task is replicated, and its probes are salted across the
    replicas.
    """
    block_counts = candidates.groupBy("home").agg(
        F.ceil(F.sum("size") / config.block_shingles).alias("pieces")
    )
    block_idx = F.pmod(F.xxhash64("node"), F.coalesce("pieces", F.lit(1)))
    with_block_counts = lookup_join(
        candidates, materialize(block_counts.filter(F.col("pieces") > 1)), ["home"]
    )
    entries = with_block_counts.select(
        "node", "root", "text", F.xxhash64("home", block_idx).alias("shard")
    )

    routes = _route_probes(
        materialize(
            members.join(entries, "node").select("node", "root", "bucket", "shard")
        )
    )
    probes = candidates.select("node", "root", "text").join(routes, "node")
    if hot_shards := detect_hot_groups(routes, ["shard"]):
        salted = hot_shards.copied(entries), hot_shards.dealt(
            probes, F.xxhash64("node")
        )
        entries, probes = (
            df.withColumn("shard", F.xxhash64("shard", "_salt")) for df in salted
        )
    return probe_shards(
        entries,
        probes,
        "node long, root long",
        lambda batch: _BlockIndex(batch, config).links,
    )


def _route_probes(members: DataFrame) -> DataFrame:
    """Route each ``node`` to every ``shard`` containing a text that shares a bucket with it and has a smaller root.

    Routes are computed per cluster rather than per text, so a bucket filled by one large cluster only costs one row
    per block.
    """
    bucket_shards = members.groupBy("bucket", "shard").agg(
        F.min("root").alias("first_root")
    )
    routes = lookup_join(
        members.select("bucket", "root").distinct(), bucket_shards, ["bucket"], "inner"
    )
    routes = materialize(
        routes.filter(F.col("root") > F.col("first_root")).drop("first_root")
    )
    routed = lookup_join(members.drop("shard"), routes, ["bucket", "root"], "inner")
    return materialize(routed.select("node", "shard").distinct())


class _BlockIndex:
    """An inverted shingle index that computes a probe's exact overlap with every text in a block at once."""

    def __init__(self, entries: pa.RecordBatch, config: SimilarityConfig) -> None:
        bags = config.bags(entries["text"])
        shingles = bags.occurrences()
        order = np.argsort(shingles)
        self.shingles = shingles[order]
        self.owners = bags.owners()[order]
        self.sizes, self.similarity = bags.sizes, config
        self.roots = entries["root"].to_numpy().copy()

    def links(self, probes: pa.RecordBatch) -> Iterator[Columns]:
        """Yield edges between matching clusters.

        Clusters are merged incrementally, so the edge count never exceeds the number of entries plus probes.
        """
        for chunk in slices(probes["text"]):
            bags = self.similarity.bags(probes["text"][chunk])
            old_roots, new_roots = [], []
            for root, shingles in zip(
                probes["root"][chunk].to_numpy(), bags.split(bags.occurrences())
            ):
                starts, ends = (
                    np.searchsorted(self.shingles, shingles, side)
                    for side in ("left", "right")
                )
                overlaps = np.bincount(
                    self.owners[concat_ranges(starts, ends - starts)],
                    minlength=len(self.sizes),
                )
                matched_roots = np.union1d(
                    self.roots[
                        self.similarity.holds(overlaps, len(shingles), self.sizes)
                    ],
                    root,
                )
                if len(matched_roots) > 1:
                    self.roots[np.isin(self.roots, matched_roots)] = matched_roots[0]
                    old_roots.extend(matched_roots[1:])
                    new_roots.extend([matched_roots[0]] * (len(matched_roots) - 1))
            yield [old_roots, new_roots]


def _document_key(key: str, text: str) -> Column:
    return F.struct(F.col(key).alias("id"), digest(sanitize_text(text)).alias("digest"))

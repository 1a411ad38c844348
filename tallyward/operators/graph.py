"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.skew import lookup_join
from tallyward.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Roots have no output row. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), so a chain converges in a number of iterations
    logarithmic in its length. Neighbours are aggregated with ``min`` and never collected into lists. Each
    iteration is materialized to shared storage, which truncates the lineage and survives executor loss.
    """
    directed_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    directed_edges = materialize(directed_edges.distinct())
    while not _is_forest_of_stars(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, min_neighbours, ["node"], "inner")
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if every non-root node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.count_if(F.col("is_root") == 0).alias("roots"),
        F.max("is_root").alias("is_root"),
    )
    return node_stats.filter(F.col("roots") + F.col("is_root") > 1).isEmpty()

"""Hot key detection and skew-aware joins.

Pooled accounts, month ends and null keys each concentrate a large share of a table under one key. Operators
that cannot pre-aggregate find those keys with ``detect_hot_groups`` and spread them across tasks. Detection
only selects a strategy, and all strategies are exact, so a key the sample misses affects performance only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.operators.sizes import (
    MIN_SPLIT_BYTES,
    estimated_bytes,
    fits_broadcast,
    hot_group_rows,
    is_auto_broadcastable,
    shuffle_partitions,
    count_source_rows,
)
from tallyward.sources.scratch import materialize

# In a many-to-many join, keys with more rows than this are split into tiles (salt buckets).
TILE_ROWS = 256

_SAMPLED_ROWS_PER_HOT_GROUP = 100
# Up to this many hot groups are inlined in the plan as a map literal, which avoids a join.
_INLINED_GROUPS = 100
# Salt buckets are hash-partitioned, so several per task are needed to keep all tasks busy.
_SALT_BUCKETS_PER_TASK = 4

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotGroups:
    """Any number of hot groups. ``with_pieces`` adds ``_pieces``: the group's salt bucket count, or null if not hot."""

    with_pieces: Transform

    def inside(self, rows: DataFrame) -> DataFrame:
        return (
            self.with_pieces(rows).filter(F.col("_pieces").isNotNull()).drop("_pieces")
        )

    def outside(self, rows: DataFrame) -> DataFrame:
        return self.with_pieces(rows).filter(F.col("_pieces").isNull()).drop("_pieces")

    def dealt(self, rows: DataFrame, salt_source: Column) -> DataFrame:
        """Add a ``_salt`` column that assigns each row to one of its group's salt buckets."""
        return self._salted(
            rows.withColumn("_salt", salt_source),
            lambda num_buckets: F.pmod("_salt", num_buckets).cast("int"),
        )

    def copied(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once for every ``_salt`` value of its group."""
        return self._salted(
            rows, lambda num_buckets: F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )

    def _salted(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        return (
            self.with_pieces(rows)
            .withColumn("_salt", salt_fn(F.coalesce("_pieces", F.lit(1))))
            .drop("_pieces")
        )


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores if it is too small on disk to use them. Larger scans are unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key)
        if estimated_bytes(rows) < num_cores * MIN_SPLIT_BYTES / 2
        else rows
    )


def detect_hot_groups(rows: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Detect hot groups from a sample, returning None if there are none. Null is treated as a regular key."""
    threshold = hot_group_rows(rows.sparkSession)
    if count_source_rows(rows) < threshold:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    return _find_groups_with_min_size(
        rows.sample(fraction, seed=0), keys, threshold * fraction
    )


def transform_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    transform_small: Transform,
    transform_large: Transform,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform_large`` to hot groups and ``transform_small`` to the rest.

    If ``keys`` is empty, the whole table is treated as one hot group.
    ``keys_from`` is a cheaper DataFrame with the same keys as ``rows``, used for hot key detection.
    """
    if not keys:
        return transform_large(rows)
    hot_groups = detect_hot_groups(rows if keys_from is None else keys_from, keys)
    if hot_groups is None:
        return transform_small(rows)
    return transform_small(hot_groups.outside(rows)).unionByName(
        transform_large(hot_groups.inside(rows))
    )


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a ``summary`` with a few rows per hot group, materializing it first and broadcasting it if it fits."""
    return rows.join(_with_join_hint(materialize(summary)), list(keys))


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Add the group-level aggregates ``aggs`` to each row. Null is treated as a regular key."""

    def aggregate_with_window(small_groups: DataFrame) -> DataFrame:
        return small_groups.withColumns(
            {name: expr.over(Window.partitionBy(*keys)) for name, expr in aggs.items()}
        )

    def aggregate_with_join(large_groups: DataFrame) -> DataFrame:
        keyed = large_groups.withColumn("_group", F.struct(*keys))
        group_totals = keyed.groupBy("_group").agg(
            *[expr.alias(name) for name, expr in aggs.items()]
        )
        return join_summary(keyed, group_totals, ["_group"]).drop("_group")

    return transform_by_group_size(
        rows, keys, aggregate_with_window, aggregate_with_join
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` to possibly skewed ``rows``. The join ``keys`` must have matching names and types.

    A lookup within the session's broadcast threshold is broadcast. Otherwise both sides are
    shuffled, with hot keys salted in ``rows`` and their lookup rows replicated for each salt value.
    Adaptive query execution (AQE) alone does not split a skewed join whose lookup side is an aggregate.

    See ``transform_by_group_size`` for ``keys_from``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    hot_groups = detect_hot_groups(rows if keys_from is None else keys_from, keys)
    return _shuffled_join(rows, lookup, keys, how, hot_groups)


class FanoutLookup:
    """A reusable right side for left joins, with any number of rows per key. It is profiled for skew once."""

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self._table, self._keys = table, keys

    def attach(self, rows: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
        """Left join the lookup to ``rows``, as ``lookup_join`` does.

        For keys that are hot in the lookup, the sides are swapped: the lookup is salted and ``rows`` is replicated.
        This spreads both the lookup rows and the resulting fan-out across tasks.
        """
        hot_groups, keys = self._crowded, self._keys
        if hot_groups is None:
            return lookup_join(rows, self._table, keys, keys_from=keys_from)

        hot_joined = _shuffled_join(
            hot_groups.inside(self._table),
            hot_groups.inside(rows),
            keys,
            "inner",
            hot_groups,
        )
        remaining_rows = rows.join(self._crowded_keys, list(keys), "left_anti")
        key_source = rows if keys_from is None else keys_from
        return lookup_join(
            remaining_rows, hot_groups.outside(self._table), keys, keys_from=key_source
        ).unionByName(hot_joined)

    @cached_property
    def _crowded(self) -> HotGroups | None:
        return (
            None
            if fits_broadcast(self._table)
            else detect_hot_groups(self._table, self._keys)
        )

    @cached_property
    def _crowded_keys(self) -> DataFrame:
        return _with_join_hint(
            materialize(
                self._crowded.inside(self._table).select(*self._keys).distinct()
            )
        )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, splitting the hot keys of ``left`` into tiles (salt buckets).

    The cost is quadratic in the rows per key and far higher than the input size suggests, so neither side is
    broadcast and partitions are not coalesced.
    """
    hot_groups = _find_groups_with_min_size(left, keys, TILE_ROWS + 1)
    num_partitions = shuffle_partitions(left.sparkSession)
    salt = F.lit(0)
    if hot_groups is not None:
        left, right = hot_groups.dealt(
            left, F.xxhash64(*left.columns)
        ), hot_groups.copied(right)
        salt = F.col("_salt")
    # Assign each key's tiles to consecutive partitions.
    partition_cols = {
        "_salt": salt,
        "_task": (F.pmod(F.hash(*keys), F.lit(num_partitions)) + salt) % num_partitions,
    }
    left, right = (
        side.withColumns(partition_cols).repartitionById(num_partitions, "_task")
        for side in (left, right)
    )
    return left.join(right.hint("merge"), [*keys, *partition_cols]).drop(
        *partition_cols
    )


def _find_groups_with_min_size(
    rows: DataFrame, keys: Sequence[str], min_size: float
) -> HotGroups | None:
    """Find groups with at least ``min_size`` rows and size their salt buckets at about half that, up to a bucket cap."""
    max_buckets = shuffle_partitions(rows.sparkSession) * _SALT_BUCKETS_PER_TASK
    num_buckets = F.least(
        F.ceil(2 * F.col("count") / min_size), F.lit(max_buckets)
    ).cast("int")
    key_hash = F.xxhash64(*keys)
    group_sizes = rows.groupBy(key_hash.alias("_digest")).count()
    hot_keys = materialize(
        group_sizes.filter(F.col("count") >= min_size).select(
            "_digest", num_buckets.alias("_pieces")
        )
    )
    collected = hot_keys.take(_INLINED_GROUPS + 1)
    if not collected:
        return None
    if len(collected) <= _INLINED_GROUPS:
        bucket_map = F.expr(
            "map({})".format(
                ", ".join(f"{group_hash}L, {count}" for group_hash, count in collected)
            )
        )
        return HotGroups(
            lambda df: df.withColumn("_pieces", F.try_element_at(bucket_map, key_hash))
        )
    bucket_lookup = _with_join_hint(hot_keys)
    return HotGroups(
        lambda df: df.join(bucket_lookup, key_hash == F.col("_digest"), "left").drop(
            "_digest"
        )
    )


def _with_join_hint(materialized_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the hot group table fits, or else a sort-merge join whose skew AQE can split."""
    return (
        F.broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df.hint("merge")
    )


def _shuffled_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_groups: HotGroups | None,
) -> DataFrame:
    """Run a shuffle join, salting any hot keys.

    A side may still be broadcast if it proves small at runtime, but not merely because it compresses well.
    """
    build_sides = [lookup, rows] if how == "inner" else [lookup]
    is_size_underestimated = any(
        is_auto_broadcastable(side) and not fits_broadcast(side) for side in build_sides
    )
    if hot_groups is not None:
        # Hot keys are identified by their hash, which depends on their data type.
        if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
            raise TypeError(
                f"{list(keys)} must have the same types on both sides of a salted join"
            )
        # Unlike a random salt, the partition id is stable across task retries.
        rows = hot_groups.dealt(rows, F.spark_partition_id())
        lookup = hot_groups.copied(lookup)
        keys = [*keys, "_salt"]
    return rows.join(
        lookup.hint("merge") if is_size_underestimated else lookup, list(keys), how
    ).drop("_salt")

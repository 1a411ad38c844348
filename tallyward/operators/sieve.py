"""Bloom filter joins, for when few rows match but the lookup keys are too large to broadcast.

A Bloom filter of bounded size is built from the lookup keys. Rows it rejects cannot match and are not shuffled. The
rest go through an exact join, so false positives affect performance but not correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.sizes import fits_broadcast, count_source_rows
from tallyward.operators.skew import lookup_join
from tallyward.sources.scratch import materialize

# The filter is broadcast as one row per 64-bit word. At this size, ten million keys give about 10% false positives.
MOST_WORDS = 1 << 20

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


class BloomFilter:
    """Bloom filter on the ``keys`` of a materialized ``build_df``. Matching rows always pass. Null is a valid key."""

    def __init__(self, build_df: DataFrame, keys: Sequence[str]) -> None:
        self._keys = keys
        self._types = build_df.select(*keys).dtypes
        num_words = min(count_source_rows(build_df) // _KEYS_PER_WORD + 1, MOST_WORDS)
        # shiftleft uses only the lowest six bits of the shift distance, so no masking is needed.
        masks = [
            F.expr(f"shiftleft(1L, int(shiftright(_hash, {34 + 6 * bit})))")
            for bit in range(_BITS_PER_KEY)
        ]
        self._place = {
            "_word": F.pmod("_hash", F.lit(num_words)),
            "_bits": reduce(lambda a, b: a.bitwiseOR(b), masks),
        }
        self._filter = materialize(
            self._placed(build_df).groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        return self._sifted(rows, True)

    def stopped(self, rows: DataFrame) -> DataFrame:
        return self._sifted(rows, False)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_hash", F.xxhash64(*self._keys)).withColumns(
            self._place
        )

    def _sifted(self, rows: DataFrame, keep_matches: bool) -> DataFrame:
        if rows.select(*self._keys).dtypes != self._types:
            raise TypeError(
                f"{list(self._keys)} are sifted by their hash, and must have the types {self._types}"
            )
        might_contain = (
            F.col("_set").bitwiseAND(F.col("_bits")).eqNullSafe(F.col("_bits"))
        )
        probed = self._placed(rows).join(F.broadcast(self._filter), "_word", "left")
        return probed.filter(might_contain == keep_matches).drop(
            "_hash", "_set", *self._place
        )


def sparse_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a selective ``lookup_join`` on materialized ``rows`` that are cheaper to scan twice than to shuffle."""
    if fits_broadcast(lookup):
        return lookup_join(rows, lookup, keys, how)
    bloom_filter = BloomFilter(lookup, keys)
    joined = lookup_join(bloom_filter.passed(rows), lookup, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(bloom_filter.stopped(rows), allowMissingColumns=True)

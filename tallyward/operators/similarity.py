"""An exact self-join on edit distance that does not compare all pairs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.values import clamp
from tallyward.operators.sizes import task_count
from tallyward.operators.skew import lookup_join, tiled_join
from tallyward.sources.scratch import materialize

MAX_EDITS = 2

# The segment count grows with log10 of the block size: more signatures per row, but far fewer rows per signature.
MIN_SEGMENTS = 3
MAX_SEGMENTS = 7


def pairs_within_two_edits(
    df: DataFrame,
    key_col: str,
    text_col: str,
    blocking_cols: Sequence[str],
    min_segments: int = MIN_SEGMENTS,
) -> DataFrame:
    """Find all pairs ``{key_col}_a < {key_col}_b`` in the same block with a Levenshtein ``distance`` of at most 2.

    When a text is split into segments, two edits affect at most two of them. Removing those two leaves a
    signature that the other text must share: the same prefix, the same suffix, and a middle part shifted by
    at most one position. Only rows with a common signature are compared, which misses no pairs, and skewed
    signatures are tiled across tasks. This extends the segment filter of Li et al., "Pass-Join" (2011).
    ``key_col`` must be unique; rows with a null text or blocking key are excluded.
    Texts are deduplicated before comparison and ``df`` is rescanned for its keys, so it should be materialized.
    """
    text_key = F.struct(
        F.struct(*blocking_cols).alias("block"), F.col(text_col).alias("text")
    )
    records = df.dropna(subset=[key_col, text_col, *blocking_cols]).select(
        F.col(key_col).alias("key"), text_key.alias("name")
    )
    text_counts = materialize(records.groupBy("name").count())
    exact_matches = (
        text_counts.filter(F.col("count") > 1)
        .select("name", "name", F.lit(0))
        .toDF("one", "other", "distance")
    )
    text_pairs = materialize(
        _find_similar_text_pairs(
            text_counts.select("name.*"), min_segments
        ).unionByName(exact_matches)
    )

    left_matches = lookup_join(
        records.toDF("first", "one"), text_pairs, ["one"], "inner"
    )
    pairs = tiled_join(records.toDF("second", "other"), left_matches, ["other"])
    return pairs.filter(
        (F.col("distance") > 0) | (F.col("first") < F.col("second"))
    ).select(
        F.least("first", "second").alias(f"{key_col}_a"),
        F.greatest("first", "second").alias(f"{key_col}_b"),
        "distance",
    )


def _find_similar_text_pairs(texts: DataFrame, min_segments: int) -> DataFrame:
    """Return each pair of distinct texts in a block that are within two edits, once, as ``one`` and ``other``."""
    num_segments = clamp(F.floor(F.log10("count")), min_segments, MAX_SEGMENTS).alias(
        "segments"
    )
    blocks = (
        texts.groupBy("block")
        .count()
        .filter(F.col("count") > 1)
        .select("block", num_segments)
    )
    # Generating signatures multiplies the rows, so first repartition each block's texts across tasks.
    block_texts = lookup_join(texts, blocks, ["block"], "inner").repartition(
        task_count(texts), "block", "text"
    )
    block_texts = materialize(block_texts)
    shorter = _signatures(block_texts, "shorter", probing=False)
    longer = _signatures(block_texts, "longer", probing=True)

    # Equal-length texts match in both directions, so lexicographic order decides which is the probe side.
    is_ordered = (F.col("longer_growth") > 0) | (
        F.col("shorter_text") < F.col("longer_text")
    )
    distance = F.when(
        is_ordered, F.levenshtein("shorter_text", "longer_text", MAX_EDITS)
    )
    shorter_key, longer_key = (
        F.struct("block", F.col(f"{side}_text").alias("text"))
        for side in ("shorter", "longer")
    )
    matches = tiled_join(shorter, longer, ["signature", "block"]).filter(distance >= 0)
    return matches.select(
        shorter_key.alias("one"), longer_key.alias("other"), distance.alias("distance")
    ).distinct()


def _segment_deletions_sql(num_segments: int, probing: bool) -> str:
    """Build SQL listing every two-segment deletion, with the length differences and shifts allowed when probing."""
    deletions = [
        f"named_struct('first', {first}, 'second', {second}, 'growth', {length_diff}, 'shift', {shift})"
        for first, second in combinations(range(num_segments), MAX_EDITS)
        for length_diff in (range(MAX_EDITS + 1) if probing else [0])
        for shift in ([-1, 0, 1] if probing and second > first + 1 else [0])
        if second == first + 1 or abs(length_diff - shift) <= 1
    ]
    return f"array({', '.join(deletions)})"


def _signatures(block_texts: DataFrame, side: str, probing: bool) -> DataFrame:
    """Generate one signature per text and deletion. Segment boundaries always follow the shorter text of a pair."""
    when_clauses = [
        f"WHEN {count} THEN {_segment_deletions_sql(count, probing)}"
        for count in range(MIN_SEGMENTS, MAX_SEGMENTS + 1)
    ]
    deletions = F.expr(f"CASE segments {' '.join(when_clauses)} END")
    length = F.length("text") - F.col("growth")

    def segment_start(segment: Column) -> Column:
        return F.floor(length * segment / F.col("segments")).cast("int")

    first, second = F.col("first"), F.col("second")
    prefix = F.left("text", segment_start(first))
    middle = F.substring(
        "text",
        segment_start(first + 1) + F.col("shift") + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right("text", length - segment_start(second + 1))
    return (
        block_texts.select("*", F.inline(deletions))
        .filter(length >= 0)
        .select(
            F.xxhash64("block", length, first, second, prefix, middle, suffix).alias(
                "signature"
            ),
            "block",
            *[F.col(column).alias(f"{side}_{column}") for column in ("text", "growth")],
        )
    )

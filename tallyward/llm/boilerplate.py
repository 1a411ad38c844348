"""Remove boilerplate lines that appear on many sites, such as cookie notices and licence footers.

Frequency is measured in distinct sites, so a line repeated a million times on a single site is kept. An article
copied by many sites is also kept: its lines appear on many sites, but not in many distinct articles. Only built-in
Spark functions are used; no rows are processed in Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.columns import digest, pack_row, unpack_row
from tallyward.operators.skew import lookup_join
from tallyward.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12
# Lines whose estimate is within this many standard errors of the threshold are counted exactly.
MARGIN_STANDARD_ERRORS = 6
# Texts that overlap by more than this fraction count as the same article. The slack allows for menus and edits.
NEAR_DUPLICATE_THRESHOLD = 0.5
WORDS_PER_SHINGLE = 5

_TRIM_CHARACTERS = " \t\r\x0b\x0c"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    *,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` and ``n_removed``.

    A line is removed if it appears on at least ``min_sites`` sites and in at least as many distinct articles. Exact
    and near duplicates count as one article, so their body is preserved and deduplication is left to a separate step.

    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept, and retained lines keep
    their order and exact content. A null site does not count towards a line's site count, but its documents are
    still cleaned. A null text stays null and has no lines; a text containing only boilerplate becomes empty.

    All rows are preserved. ``key`` is only used to distribute duplicate texts across tasks, so it may be null or
    non-unique. Existing ``n_lines`` and ``n_removed`` columns are overwritten. Texts are shuffled at most once for
    rewriting, and near-duplicate candidates once more for comparison; all other steps shuffle hashes.
    """
    document_key = F.struct(
        F.xxhash64(key).alias("key"), digest(F.col(text)).alias("content")
    )
    hashed_lines = materialize(_explode_hashed_lines(docs, document_key, text, site))
    candidate_lines = materialize(
        lookup_join(
            hashed_lines,
            find_boilerplate_lines(hashed_lines, min_sites, sketch_bits),
            ["line"],
            "left_semi",
        )
    )
    texts = docs.select(digest(F.col(text)).alias("content"), F.col(text).alias("text"))
    boilerplate_lines = _filter_by_article_count(candidate_lines, texts, min_sites)
    removals = lookup_join(
        candidate_lines, boilerplate_lines, ["line"], "left_semi"
    ).groupBy("document")
    removals = materialize(removals.agg(F.collect_set("position").alias("cuts")))

    joined = pack_row(docs, document=document_key).join(removals, "document", "left")
    lines = F.split(F.col("row")[text], "\n")
    results = {
        text: F.when(F.col("cuts").isNull(), F.col("row")[text]).otherwise(
            _remove_lines(lines, F.col("cuts"))
        ),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size("cuts"), F.lit(0)).cast("long"),
    }
    return unpack_row(joined, docs.columns, results)


def find_boilerplate_lines(
    hashed_lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line`` with at least ``min_sites`` distinct ``site`` values, plus ``sites`` and ``is_exact``.

    Each task builds one HyperLogLog sketch per line, and the aggregation merges them, so a line on a billion pages
    costs one sketch per task. Only lines estimated near the threshold get an exact distinct count, and those have
    few sites by definition.
    """
    if min_sites < 2:
        raise ValueError("boilerplate needs at least two sites")
    margin = math.ceil(
        min_sites * MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    approx_counts = materialize(
        hashed_lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites")
        )
        .filter(F.col("sites") >= max(min_sites - margin, 2))
    )
    is_above_margin = F.col("sites") > min_sites + margin
    exact_counts = (
        lookup_join(
            hashed_lines,
            approx_counts.filter(~is_above_margin).select("line"),
            ["line"],
            "left_semi",
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    accepted_estimates = approx_counts.filter(is_above_margin).withColumn(
        "is_exact", F.lit(False)
    )
    return materialize(
        accepted_estimates.unionByName(exact_counts.withColumn("is_exact", F.lit(True)))
    )


def _filter_by_article_count(
    hashed_lines: DataFrame, texts: DataFrame, min_articles: int
) -> DataFrame:
    """Return lines in at least ``min_articles`` distinct texts, excluding near duplicates of their reference text.

    Each text is compared only with the line's reference text, which avoids an all-pairs comparison of duplicates.
    No text is read for a line when length differences alone show that it has enough distinct articles.
    """

    def find_frequent_lines(articles: DataFrame) -> DataFrame:
        return materialize(
            articles.groupBy("line")
            .count()
            .filter(F.col("count") >= min_articles)
            .select("line")
        )

    occurrences = (
        hashed_lines.filter(F.col("site").isNotNull())
        .select("line", "document.content", "size")
        .distinct()
    )
    occurrences = _with_reference_texts(materialize(occurrences))
    has_similar_length = F.least(
        "size", "model_size"
    ) > NEAR_DUPLICATE_THRESHOLD * F.greatest("size", "model_size")
    candidates = occurrences.filter(
        has_similar_length & (F.col("content") != F.col("model"))
    )
    candidates = lookup_join(
        candidates,
        find_frequent_lines(occurrences.filter(~has_similar_length)),
        ["line"],
        "left_anti",
    )
    near_duplicates = _filter_near_duplicate_pairs(
        materialize(candidates.select("content", "model").distinct()), texts
    )
    return find_frequent_lines(
        lookup_join(occurrences, near_duplicates, ["content", "model"], "left_anti")
    )


def _with_reference_texts(occurrences: DataFrame) -> DataFrame:
    """Add each line's reference text (``model``, ``model_size``): the containing text closest to the median length.

    When most of the texts are duplicates, this selects one of them rather than a teaser or a long page quoting the line.
    """
    medians = materialize(
        occurrences.groupBy("line").agg(F.median("size").alias("median"))
    )
    nearest = F.min(
        F.struct(F.abs(F.col("size") - F.col("median")), "content", "size")
    ).alias("nearest")
    references = (
        lookup_join(occurrences, medians, ["line"]).groupBy("line").agg(nearest)
    )
    references = references.select("line", "nearest.content", "nearest.size").toDF(
        "line", "model", "model_size"
    )
    return lookup_join(occurrences, materialize(references), ["line"])


def _filter_near_duplicate_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the (``content``, ``model``) pairs whose shingle overlap exceeds ``NEAR_DUPLICATE_THRESHOLD`` for both texts."""
    content_hashes = materialize(
        pairs.select(F.explode(F.array("content", "model")).alias("content")).distinct()
    )
    distinct_texts = lookup_join(
        texts, content_hashes, ["content"], "left_semi"
    ).dropDuplicates(["content"])
    shingles = materialize(
        distinct_texts.select("content", _shingle_hashes(F.col("text")).alias("own"))
    )
    joined = lookup_join(
        pairs.join(shingles, "content"),
        shingles.toDF("model", "other"),
        ["model"],
        keys_from=pairs,
    )
    is_near_duplicate = F.size(
        F.array_intersect("own", "other")
    ) > NEAR_DUPLICATE_THRESHOLD * F.greatest(F.size("own"), F.size("other"))
    return materialize(joined.filter(is_near_duplicate).select("content", "model"))


def _shingle_hashes(text: Column) -> Column:
    """Return the distinct hashes of a text's word shingles. A text shorter than the shingle size yields one shingle."""

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - WORDS_PER_SHINGLE + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, WORDS_PER_SHINGLE))
        )

    return F.array_distinct(
        F.transform(
            F.array(F.regexp_extract_all(text, F.lit(r"\S+"), 0)), hash_shingles
        )[0]
    )


def _remove_lines(lines: Column, positions: Column) -> Column:
    def join_remaining_lines(bound_lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.array_size(bound_lines) - 1), positions
        )
        return F.array_join(
            F.transform(
                remaining_positions, lambda position: F.get(bound_lines, position)
            ),
            "\n",
        )

    # Bind the lines to a lambda variable so they are evaluated once, not once per position in the inner transform.
    return F.transform(F.array(lines), join_remaining_lines)[0]


def _explode_hashed_lines(
    docs: DataFrame, document_key: Column, text: str, site: str
) -> DataFrame:
    # Hash the site because HyperLogLog sketches ignore empty strings.
    site_hash = F.when(F.col(site).isNotNull(), F.xxhash64(site))
    keyed_docs = docs.select(
        document_key, site_hash, F.length(text), F.split(text, "\n")
    )
    return (
        keyed_docs.toDF("document", "site", "size", "lines")
        .select(
            "document", "site", "size", F.posexplode("lines").alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(_TRIM_CHARACTERS)))
        .filter(F.col("line") != "")
        .withColumn("line", digest(F.col("line")))
    )

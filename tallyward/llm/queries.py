"""Predefined corpus jobs over a directory of Parquet tables, configured for the standard corpus."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.boilerplate import remove_boilerplate
from tallyward.llm.byte_bpe import ByteCodec, encode_and_decode
from tallyward.llm.columns import sanitize_text
from tallyward.llm.curriculum import (
    assign_cyclic_schedules,
    plan_curriculum,
    word_count,
)
from tallyward.llm.language import identify_languages, train_language_model
from tallyward.llm.main_text import extract_main_text
from tallyward.llm.multi_index import build_index, calibrate, find_nearest_neighbours
from tallyward.llm.near_duplicates import cluster_near_duplicates
from tallyward.llm.tables import read_table, vocabulary_path
from tallyward.llm.threshold_top_k import exact_top_k, quantize
from tallyward.llm.token_counts import TokenCounter, count_tokens
from tallyward.sources.scratch import materialize

log = logging.getLogger(__name__)

PIECE_VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096

# Sampling weights at the start, middle and end of training. They integrate to 5, 2 and 1: high-weight sources
# decay, and low-weight sources ramp up towards the end.
SOURCE_SCHEDULES = ((6.0, 5.25, 3.5), (2.0, 2.0, 2.0), (0.0, 0.75, 2.5))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", sanitize_text("text").alias("text")
    )
    docs_with_counts = count_tokens(
        docs, TokenCounter(vocabulary_path(PIECE_VOCABULARY))
    )
    return docs_with_counts.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first position."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_curriculum(
        doc_sizes, assign_cyclic_schedules(doc_sizes, SOURCE_SCHEDULES), F.col("size")
    )
    projected = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return projected.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th embedding, calibrating probes to the target recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    index = build_index(vectors)
    calibration = calibrate(index, queries, k=20)
    log.info("%d probes reach a recall of %.3f", calibration.probes, calibration.recall)
    return find_nearest_neighbours(index, queries, k=20, probes=calibration.probes)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 matches for every 100th embedding, with components rounded down in steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 1024)
    )
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(
        docs, ByteCodec.from_file(vocabulary_path(BYTE_VOCABULARY))
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, holding out a third of the documents from model training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, labelling each cluster with its smallest ``doc_id``."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)

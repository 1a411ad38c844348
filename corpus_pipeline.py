"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. See each stage's operator for how it handles nulls, ties, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.boilerplate import remove_boilerplate
from tallyward.llm.byte_bpe import ByteCodec, encode_and_decode
from tallyward.llm.columns import pack_row, sanitize_text, unpack_row
from tallyward.llm.curriculum import (
    assign_cyclic_schedules,
    plan_curriculum,
    training_order,
    word_count,
)
from tallyward.llm.language import identify_languages, train_language_model
from tallyward.llm.near_duplicates import drop_near_duplicates
from tallyward.llm.queries import BYTE_VOCABULARY, SOURCE_SCHEDULES
from tallyward.llm.tables import read_table, vocabulary_path
from tallyward.operators.ordering import with_write_order_number
from tallyward.sources.scratch import materialize

# Minimum fraction of a document that must be confidently identified as a single language.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no dominant language, and set ``lang`` to the predicted language.

    The model is trained on the labeled documents. If there are none, every document is dropped.
    """
    packed_df = pack_row(docs, text=F.col("text"))
    identified_df = identify_languages(packed_df, train_language_model(docs)).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return unpack_row(identified_df, docs.columns, {"lang": F.col("lang_pred")})


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many sources, drop documents left blank as a result, and recompute ``n_chars``.

    Duplicates of an article retain their body text so that the next stage can keep one of them.
    """
    packed_df = pack_row(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    packed_df = packed_df.withColumn("row", F.col("row").dropFields("text"))
    cleaned_df = remove_boilerplate(packed_df).filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return unpack_row(
        cleaned_df,
        docs.columns,
        {"text": F.col("text"), "n_chars": F.length("text").cast("long")},
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort the result into training order."""
    packed_df = pack_row(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), content=F.xxhash64("text")
    )
    schedules = assign_cyclic_schedules(docs, SOURCE_SCHEDULES)
    plan = plan_curriculum(
        packed_df, schedules, word_count("row.text"), keys=("doc_id", "content")
    )
    return unpack_row(training_order(plan, ("doc_id", "content")), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``token_ids``. ``round_trips`` is true if they decode to the exact bytes of the text.

    ``training_order`` is the 1-based row number in the source mix, needed because scan order is not guaranteed.
    ``docs`` must therefore be the output of ``mix_sources``, or a plain scan of the files it was written to.
    """
    numbered_df = with_write_order_number(docs, "training_order")
    encoded_df = encode_and_decode(
        numbered_df, ByteCodec.from_file(vocabulary_path(BYTE_VOCABULARY))
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text").cast("binary")).alias("round_trips"),
        "training_order",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_of_each_copy),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

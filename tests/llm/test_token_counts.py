from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyward.llm import queries
from tallyward.llm.tables import vocabulary_path
from tallyward.llm.token_counts import TokenCounter, count_tokens
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_changed_columns,
    make_documents,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path(queries.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(vocabulary_path(queries.PIECE_VOCABULARY))


def test_counts_match_sentencepiece_for_edge_case_null_and_long_texts(
    spark, counter, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        generate_text(random.Random(1), 250_000),
        "theon" * 30_000,
    ]
    expected = [
        (doc_id, len(library.encode(text or ""))) for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        count_tokens(make_documents_from_texts(spark, texts), counter).select(
            "doc_id", "n_tokens"
        ),
        expected,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n\r;.the"), min_size=1, max_size=5))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_merges_only_out_of_vocabulary_pre_tokens(counter, monkeypatch):
    calls = []
    original_merged_count = counter.merged_count
    monkeypatch.setattr(
        counter,
        "merged_count",
        lambda pre_token: calls.append(pre_token) or original_merged_count(pre_token),
    )
    counter.count(pa.array(["People thereationer about information"]))
    assert calls == [" thereationer"]


def test_handles_duplicate_rows_null_ids_and_invalid_utf8(spark, counter, library):
    docs = make_documents(spark, [(None, "ab"), (None, "ab")])
    docs = docs.withColumn(
        "text", F.concat("text", F.unhex(F.lit("ff")).cast("string"))
    )
    expected = [(None, len(library.encode("ab\ufffd")))] * 2
    assert_rows(count_tokens(docs, counter).select("doc_id", "n_tokens"), expected)


def test_preserves_other_columns_and_handles_empty_input(spark, counter):
    docs = with_conflicting_columns(make_documents_from_texts(spark, ["text"]))
    assert find_changed_columns(count_tokens(docs, counter)) == {"n_tokens"}
    assert count_tokens(make_documents(spark, []), counter).isEmpty()


def test_filter_on_token_count_avoids_shuffle_and_evaluates_udf_once(spark, counter):
    plan = get_query_plan(
        count_tokens(make_documents_from_texts(spark, ["text"]), counter).filter(
            "n_tokens > 1"
        )
    )
    assert "Exchange" not in plan
    assert plan.count(") ArrowEvalPython") == 1


def test_query_counts_tokens_for_every_document(spark, small_data, library):
    expected = []
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        n_tokens = len(library.encode(row["text"]))
        expected.append(
            (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 4096)
        )
    assert_rows(queries.token_counts(spark, small_data), expected)

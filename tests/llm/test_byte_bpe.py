from __future__ import annotations

import base64
import random
import sys
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import queries
from tallyward.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteCodec,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    merge_bytes,
)
from tallyward.llm.tables import vocabulary_path
from tallyward.session import create_local_dataframe
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    find_changed_columns,
    make_documents,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = Path(vocabulary_path(queries.BYTE_VOCABULARY)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec() -> ByteCodec:
    return ByteCodec.from_file(vocabulary_path(queries.BYTE_VOCABULARY))


def brute_force_bpe_merge(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def test_merges_leftmost_pair_first_on_rank_tie():
    assert merge_bytes(b"aaaaa", {b"aa": 0}) == [b"aa", b"aa", b"a"]
    assert merge_bytes(b"abc", {b"ab": 1, b"bc": 0}) == [b"a", b"bc"]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
)
def test_segment_tree_merge_matches_brute_force(text, tokens):
    ranks = {token.encode(): rank for rank, token in enumerate(tokens)}
    assert merge_bytes(text.encode(), ranks) == brute_force_bpe_merge(
        text.encode(), ranks
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.text(st.characters(exclude_categories=["Cs"])) | st.text(" \n\t's1a."))
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, library, text):
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode_ordinary(text)]


def test_pretokenization_matches_tiktoken_for_new_unicode_letters_and_digits(
    codec, library
):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # After a letter or digit, "'s" is a single pre-token. After any other symbol it is split.
    texts = [f"{character}'s" for character in alphanumerics if not character.isalnum()]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_edge_case_null_and_long_texts_match_tiktoken_and_round_trip(
    spark, codec, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        generate_text(random.Random(1), 250_000, "dd"),
        "theon" * 8_000,
    ]
    result_df = decode_tokens(
        encode_texts(make_documents_from_texts(spark, texts), codec), codec
    )
    assert collect_by_id(result_df, "token_ids") == dict(
        enumerate(library.encode_ordinary(text or "") for text in texts)
    )
    assert collect_by_id(result_df, "decoded") == dict(
        enumerate((text or "").encode() for text in texts)
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, codec, library):
    partial_utf8_id = library.encode_single_token(b"\xc3")
    cases = [None, [None], [-1], [0, 10**6], [], [partial_utf8_id]]
    tokens_df = create_local_dataframe(
        spark, list(enumerate(cases)), "doc_id long, token_ids array<int>"
    )
    assert collect_by_id(decode_tokens(tokens_df, codec), "decoded") == dict(
        enumerate([None] * 4 + [b"", b"\xc3"])
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteCodec({b"a": 0})


def test_preserves_duplicate_rows_and_other_columns_and_handles_empty_input(
    spark, codec
):
    result_df = encode_and_decode(
        with_conflicting_columns(make_documents(spark, [(None, "text")] * 2)), codec
    )
    assert result_df.count() == 2
    assert find_changed_columns(result_df) == {"token_ids", "decoded"}
    assert encode_and_decode(make_documents(spark, []), codec).isEmpty()


def test_query_returns_token_count_and_hashes_per_document(spark, small_data, library):
    expected = []
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        token_ids = library.encode_ordinary(row["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        ]
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, small_data), expected)

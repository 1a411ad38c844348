"""Byte-level BPE encoding and decoding using the merge ranks of a ``.tiktoken`` file.

A segment tree over the byte positions of a pre-token keeps the leftmost lowest-rank pair at the root. Each merge
updates three leaves, so a pre-token of n bytes takes O(n log n), even for a megabyte of text without whitespace.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.batches import BoundedCache, to_list_array, with_computed_columns
from tallyward.llm.columns import sanitize_text

# Standard pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits that are newer than tiktoken's Unicode tables, so tiktoken splits them like other symbols.
_NEWER_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_NONCHARACTER = "\uffff"

_NO_PAIR = sys.maxsize


def encode_texts(docs: DataFrame, codec: ByteCodec, text: str = "text") -> DataFrame:
    """Add ``token_ids`` for the full text, without special tokens. Does not shuffle.

    Null and empty texts produce an empty array. All rows are preserved, including duplicates, as are all columns
    except an existing ``token_ids``. The broadcast size is bounded by the vocabulary size.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)
    return with_computed_columns(
        docs,
        sanitize_text(text),
        "token_ids array<int>",
        lambda texts: [broadcast_codec.value.encode(texts)],
    )


def decode_tokens(
    df: DataFrame, codec: ByteCodec, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids to bytes, adding or replacing ``decoded``. A truncated sequence may not be valid UTF-8.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    return with_computed_columns(
        df,
        F.col(token_ids),
        "decoded binary",
        lambda ids: [broadcast_codec.value.decode(ids)],
    )


def encode_and_decode(
    docs: DataFrame, codec: ByteCodec, text: str = "text"
) -> DataFrame:
    """Run the equivalent of ``encode_texts`` then ``decode_tokens`` in a single JVM-to-Python round trip."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        token_ids = broadcast_codec.value.encode(texts)
        return [token_ids, broadcast_codec.value.decode(token_ids)]

    return with_computed_columns(
        docs, sanitize_text(text), "token_ids array<int>, decoded binary", round_trip
    )


class ByteCodec:
    """Encoder and decoder for a byte-level vocabulary in which a token's id is also its merge rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._encoded = BoundedCache(partial(_encode_pre_token, dict(ranks)))

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteCodec:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        lookup = self._encoded.__getitem__
        has_newer_chars = pc.match_substring_regex(texts, _NEWER_CHARACTERS)
        pre_tokenized = map(
            self._pre_tokens, texts.to_pylist(), has_newer_chars.to_pylist()
        )
        encoded = [b"".join(map(lookup, pre_tokens)) for pre_tokens in pre_tokenized]
        token_ids = np.frombuffer(b"".join(encoded), np.intc)
        return to_list_array(
            token_ids, [len(ids) // token_ids.itemsize for ids in encoded]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_vocabulary, ids, None))
        decoded = pc.binary_join(
            to_list_array(tokens, token_ids.value_lengths().fill_null(0).to_numpy()),
            b"",
        )
        return pc.if_else(token_ids.is_valid(), decoded, None)

    def _pre_tokens(self, text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(_NEWER_CHARACTERS, _NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def _encode_pre_token(ranks: Mapping[bytes, int], pre_token: str) -> bytes:
    """Return the token ids packed as native integers, so a text's ids can be concatenated without a loop."""
    data = pre_token.encode()
    parts = [data] if data in ranks else merge_bytes(data, ranks)
    return array("i", [ranks[part] for part in parts]).tobytes()


def merge_bytes(data: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Repeatedly merge the lowest-rank adjacent pair, leftmost first, until no pair is in the vocabulary.

    Leaf p represents the pair formed by the part starting at byte p and the next part. It stores
    ``rank * num_leaves + p``, so the minimum at the root encodes both the lowest rank and its leftmost position.
    """
    size = len(data)
    num_leaves = 1 << (size - 1).bit_length()
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))

    def get_pair_priority(start: int) -> int:
        middle = next_start[start]
        rank = ranks.get(data[start : next_start[middle]]) if middle < size else None
        return _NO_PAIR if rank is None else rank * num_leaves + start

    def update_leaf(position: int, priority: int) -> None:
        node = num_leaves + position
        while node and tree[node] != priority:
            tree[node] = priority
            priority = min(priority, tree[node ^ 1])
            node >>= 1

    tree = [_NO_PAIR] * (2 * num_leaves)
    tree[num_leaves : num_leaves + size] = map(get_pair_priority, range(size))
    for node in range(num_leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != _NO_PAIR:
        start = tree[1] % num_leaves
        right_start = next_start[start]
        next_start[start] = next_start[right_start]
        prev_start[next_start[start]] = start
        update_leaf(right_start, _NO_PAIR)
        update_leaf(start, get_pair_priority(start))
        if start:
            update_leaf(prev_start[start], get_pair_priority(prev_start[start]))

    parts, start = [], 0
    while start < size:
        parts.append(data[start : next_start[start]])
        start = next_start[start]
    return parts

"""Exact token counts for SentencePiece BPE vocabularies, with a fast path for whole tokens.

Two properties are precomputed from the vocabulary. First, bytes that are not adjacent in any piece can never be
merged, so text can be split between them into pre-tokens that encode independently. Second, most (but not all)
vocabulary strings encode as a single token on their own. Pre-tokens matching such a string count as one token,
and only the rest go through the merge loop.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallyward.llm.batches import (
    BoundedCache,
    lengths_to_offsets,
    with_computed_columns,
)
from tallyward.llm.columns import sanitize_text

# SentencePiece's whitespace marker. It is always converted back to a space, which takes only one byte.
_SPACE_MARK = "▁"


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text excluding BOS and EOS tokens. Does not shuffle.

    Null and empty texts have zero tokens, and strings such as ``<s>`` are treated as plain text. All rows (including
    duplicates) and columns are preserved, but an existing ``n_tokens`` is overwritten. The broadcast size is bounded
    by the vocabulary.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    return with_computed_columns(
        docs,
        sanitize_text(text),
        "n_tokens long",
        lambda texts: [broadcast_counter.value.count(texts)],
    )


class TokenCounter:
    """Counts tokens using lookup tables precomputed from the vocabulary of a ``.model`` file.

    Raises ``ValueError`` for a model that is not plain BPE with byte fallback.
    """

    def __init__(self, model_path: str) -> None:
        self._library = processor = SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._scores = {
            processor.id_to_piece(token_id).replace(
                _SPACE_MARK, " "
            ): processor.get_score(token_id)
            for token_id in range(processor.vocab_size())
            if not any(check(token_id) for check in special_token_checks)
        }
        self._separable = _separable_byte_pairs(self._scores)
        self.whole_tokens = frozenset(
            piece for piece in self._scores if self.merged_count(piece) == 1
        )
        self._counts = BoundedCache(self._count_pre_token)
        self._require_agreement(model_path)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pre_tokens, text_offsets = self.pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        unique_pre_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._counts.__getitem__, unique_pre_tokens),
            np.int64,
            len(unique_pre_tokens),
        )
        return np.diff(
            lengths_to_offsets(counts[encoded.indices.to_numpy()])[text_offsets]
        )

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and each text's start offset in that array."""
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARK, " ").encode()
            for text in texts.to_pylist()
        ]
        starts = lengths_to_offsets([len(text) for text in normalized])
        data = np.frombuffer(b"".join(normalized), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[_byte_pairs(data)]
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pre_tokens, np.searchsorted(boundaries, starts)

    def merged_count(self, pre_token: str) -> int:
        """Apply all possible BPE merges, highest score first and leftmost on ties, and return the token count."""
        size = len(pre_token)
        ends = {start: start + 1 for start in range(size)}
        starts = {start + 1: start for start in range(size)}
        merge_heap: list[tuple[float, int, int, int]] = []

        def push_merge(start: int, middle: int, end: int) -> None:
            if (score := self._scores.get(pre_token[start:end])) is not None:
                heapq.heappush(merge_heap, (-score, start, middle, end))

        for start in range(size - 1):
            push_merge(start, start + 1, start + 2)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if ends.get(start) == middle and ends.get(middle) == end:
                del ends[middle]
                ends[start], starts[end] = end, start
                if start > 0:
                    push_merge(starts[start], start, end)
                if end < size:
                    push_merge(start, end, ends[end])
        symbols = (pre_token[start:end] for start, end in ends.items())
        # Byte fallback: an out-of-vocabulary character is encoded as one token per byte.
        return sum(
            1 if symbol in self._scores else len(symbol.encode()) for symbol in symbols
        )

    def _count_pre_token(self, pre_token: str) -> int:
        return 1 if pre_token in self.whole_tokens else self.merged_count(pre_token)

    def _require_agreement(self, model_path: str) -> None:
        """Validate the model type by comparing token counts with SentencePiece.

        The type cannot be queried directly, but other model types give different counts on their own vocabulary.
        """
        samples = [*self._scores, "\U0010fffd"]
        expected = [
            len(tokens) for tokens in self._library.encode(samples, num_threads=1)
        ]
        if self.count(pa.array(samples)).tolist() != expected:
            raise ValueError(
                f"{model_path} is not a plain BPE model with byte fallback"
            )
        self._counts.clear()


def _separable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and do not occur in any piece."""
    is_continuation = np.arange(1 << 16) & 0xC0 == 0x80
    separable = ~is_continuation
    # 0xFF never occurs in UTF-8, so the extra pairs introduced by this separator cannot match any text.
    separable[
        _byte_pairs(
            np.frombuffer(b"\xff".join(piece.encode() for piece in pieces), np.uint8)
        )
    ] = False
    return separable


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]

"""Scan text for potential credentials. The rules favour recall; a downstream model filters out false positives."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.batches import Columns, with_computed_columns
from tallyward.llm.columns import sanitize_text

CONTEXT_CHARACTERS = 48

# Encrypted and PGP keys have header lines such as "Proc-Type: 4,ENCRYPTED" before the body.
_PRIVATE_KEY_HEADER = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----\s*(?:[\w-]++: .{0,200}+\n\s*+)*"
# Quoted values may contain spaces and punctuation.
_VALUE = r"""(?<=")[^"\n]{6,}+(?=")|(?<=')[^'\n]{6,}+(?=')|[^\s"'`,;]{6,}"""

# Each pattern captures the candidate in group 1. When matches overlap, the earlier rule takes precedence.
RULES = {
    "private_key": re.compile(rf"{_PRIVATE_KEY_HEADER}([\w+/=][\w+/=\s\\]*[\w+/=])"),
    "url_password": re.compile(r"://[^\s:/@]*:([^\s/@]+)@"),
    "assignment": re.compile(rf"""[=:][=>]?[ \t]*["'`]?({_VALUE})"""),
    "opaque_string": re.compile(
        r"(?<![\w+/-])([\w+/-]{20,}(?:\.[\w+/-]{10,})*={0,2})", re.ASCII
    ),
}
# An assigned value is only a candidate if the name it is assigned to contains one of these keywords.
_SECRET_NAME = re.compile(
    r"""(?:auth|credential|key|pass|pwd|secret|token)\w*["'\]]*\s*\Z""", re.IGNORECASE
)

_CANDIDATE_FIELDS = "rule: string, start: long, end: long, before: string, candidate: string, after: string"


def find_candidates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source"
) -> DataFrame:
    """Scan each document's full text and return one row per candidate secret, without a shuffle.

    The output columns are ``doc_id``, ``path``, ``rule``, ``start`` and ``end`` (zero-based code point offsets),
    ``candidate``, and the same-line context ``before`` and ``after`` it. Null and empty texts produce no rows.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        return [[list(iter_candidates(text)) for text in texts.to_pylist()]]

    projected = docs.select(
        F.col(key).alias("doc_id"),
        F.col(path).alias("path"),
        sanitize_text(text).alias("text"),
    )
    scanned = with_computed_columns(
        projected,
        F.col("text"),
        f"found array<struct<{_CANDIDATE_FIELDS}>>",
        scan_batch,
    )
    return scanned.select("doc_id", "path", F.inline("found"))


def iter_candidates(text: str) -> Iterator[tuple[str, int, int, str, str, str]]:
    matched_mask = bytearray(len(text))
    for rule, pattern in RULES.items():
        for start, end in (
            _find_assignment_spans(text)
            if rule == "assignment"
            else _find_spans(pattern, text)
        ):
            if matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\x01" * (end - start)
                before = text[max(start - CONTEXT_CHARACTERS, 0) : start].rpartition(
                    "\n"
                )[2]
                after = text[end : end + CONTEXT_CHARACTERS].partition("\n")[0]
                yield rule, start, end, before, text[start:end], after


def _find_spans(pattern: re.Pattern[str], text: str) -> Iterator[tuple[int, int]]:
    return (match.span(1) for match in pattern.finditer(text))


def _find_assignment_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of values assigned to secret-like names.

    The name is checked first so that matching a non-secret value cannot consume a later ``&token=...``.
    """
    last_end = 0
    for separator in re.finditer("[=:]", text):
        offset = separator.start()
        if offset >= last_end and _SECRET_NAME.search(
            text, max(offset - CONTEXT_CHARACTERS, 0), offset
        ):
            if value_match := RULES["assignment"].match(text, offset):
                last_end = value_match.end()
                yield value_match.span(1)

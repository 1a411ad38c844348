"""Naive pure-Python reference implementations of logic that SQL cannot express."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        current = [row]
        for column, char_b in enumerate(b):
            current.append(
                min(
                    previous[column + 1] + 1,
                    current[column] + 1,
                    previous[column] + (char_a != char_b),
                )
            )
        previous = current
    return previous[-1]


def parse_csv_records(text: str | None) -> list[list[str]]:
    """Parse CSV text into a header and records. Return an empty list for null text or unbalanced quotes."""
    if text is None or text.count('"') % 2:
        return []
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]


def get_valid_records(text: str | None, columns: Sequence[str]) -> list[tuple]:
    """Return the record number and ``columns`` values of each record whose field count matches the header."""
    header, *records = parse_csv_records(text) or [[]]
    return [
        (
            record_number,
            *[
                record[header.index(column)] or None if column in header else None
                for column in columns
            ],
        )
        for record_number, record in enumerate(records, 1)
        if len(record) == len(header)
    ]

"""Column expressions for parsing CSV exports.

The grammar is RFC 4180 with any single-character delimiter and LF or CRLF line endings. A quote opens a quoted field
only at the start of a field, so ``O"Neil`` needs no quoting. Text after a closing quote is malformed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking and keep matching linear.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'


class CsvGrammar:
    def __init__(self, sep: str = ",") -> None:
        if len(sep) != 1 or sep in '"\r\n':
            raise ValueError(f"{sep!r} cannot be a delimiter")
        self._sep, self._mark = sep, re.escape(sep)
        self._field = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!")[^{self._mark}]*+)'

    def ends_in_quotes(self, line: Column, starts_in_quotes: bool) -> Column:
        """Return whether ``line`` ends inside a quoted field, meaning the record continues on the next line."""
        text = F.concat(F.lit('"'), line) if starts_in_quotes else line
        pattern = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^{self._mark}]*+{self._mark})*+{_OPEN_QUOTED_FIELD_PATTERN}\z'
        return F.when(line.contains('"'), text.rlike(pattern)).otherwise(
            starts_in_quotes
        )

    def fields(self, record: Column) -> Column:
        """Split a record into fields, preserving quotes. Return null if the record is malformed."""
        terminated_record = F.concat(record, F.lit(self._sep))
        raw_fields = F.regexp_extract_all(
            terminated_record, F.lit(f"({self._field}){self._mark}"), 1
        )
        is_valid = terminated_record.rlike(rf"\A(?:{self._field}{self._mark})++\z")
        return F.when(~record.contains('"'), F.split(record, self._mark)).when(
            is_valid, raw_fields
        )

    def plain_width(self, record: Column) -> Column:
        """Count a record's fields without splitting it. Return null if the record contains quotes."""
        delimiter_bytes = F.octet_length(record) - F.octet_length(
            F.replace(record, F.lit(self._sep))
        )
        return F.when(
            ~record.contains('"'),
            (delimiter_bytes / len(self._sep.encode())).cast("int") + 1,
        )


def strip_line_ending(line: Column) -> Column:
    # Slice by bytes, because counting characters would take two passes over the line.
    stripped = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def unquoted(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)

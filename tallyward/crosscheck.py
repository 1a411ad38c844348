"""Independent reference queries in DuckDB SQL, used by the tests to verify the Spark results.

Each is stored in the ``sql`` directory of its query's package and named after what it computes. A statement can
select from another by that name, and can apply the text functions below to a column.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_WHITESPACE = r"[ \t\n\x0B\f\r]*"
_DAY = "[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}"
_TIME = "[0-9]{2}(:[0-9]{2}){1,2}"
_DATE = rf"^{_WHITESPACE}({_DAY})([ T]{_TIME})?{_WHITESPACE}$"
_NUMBER = rf"(?i)^{_WHITESPACE}([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan){_WHITESPACE}$"

TEXT_FUNCTIONS = {
    "TRIMMED": r"regexp_replace(@, '^\p{Zs}+|\p{Zs}+$', '', 'g')",
    # DuckDB maps case one character at a time; Unicode also has multi-character and context-sensitive rules.
    "UPPER_CASED": "upper(replace(@, 'ß', 'ss'))",
    "LOWER_CASED": r"lower(regexp_replace(replace(@, 'İ', 'i̇'), '(\pL\pM*)Σ(\PL|$)', '\1ς\2', 'g'))",
    "PARSED_DATE": rf"try_cast(replace(regexp_extract(@, '{_DATE}', 1), '/', '-') AS DATE)",
    "PARSED_NUMBER": rf"try_cast(regexp_extract(@, '{_NUMBER}', 1) AS DOUBLE)",
}

_TEXT_FUNCTION_CALL = re.compile(rf"\b({'|'.join(TEXT_FUNCTIONS)})\(([\w.]+)\)")
_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements keyed by name, with their dependencies inlined as CTEs."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    files = [file for sql_dir in sql_dirs for file in sql_dir.glob("*.sql")]
    statements = {
        file.stem: _expand_text_functions(file.read_text(encoding="utf-8"))
        for file in files
    }
    return {name: _with_source_ctes(name, statements) for name in sorted(statements)}


def _expand_text_functions(sql: str) -> str:
    return _TEXT_FUNCTION_CALL.sub(
        lambda match: TEXT_FUNCTIONS[match[1]].replace("@", match[2]), sql.strip()
    )


def _with_source_ctes(name: str, statements: dict[str, str]) -> str:
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            source
            for source in _TABLE_REFERENCE.findall(statements[current])
            if source in statements and source != current
        ]
        pending.extend(
            source for source in dependencies[current] if source not in dependencies
        )
    topological_order = TopologicalSorter(dependencies).static_order()
    ctes = [
        f"{source} AS (\n{statements[source]}\n)"
        for source in topological_order
        if source != name
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statements[name]}\n)"
        if ctes
        else statements[name]
    )

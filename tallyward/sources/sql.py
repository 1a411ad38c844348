"""Validate and plan user-supplied SQL."""

from __future__ import annotations

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

COMMENT_OR_STRING_PATTERN = (
    r"""--[^\n]*|/\*[\s\S]*?\*/|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
)

_IDENTIFIER_PATTERN = r"\w+|`\w+`"
_QUALIFIED_NAME_RE = re.compile(
    rf"{COMMENT_OR_STRING_PATTERN}|(?<![\w.])(?P<layer>{_IDENTIFIER_PATTERN})\s*\.\s*(?P<table>{_IDENTIFIER_PATTERN})(?P<column>\s*\.)?|`[^`]*`"
)


def plan_read_only_query(session: SparkSession, sql: str) -> DataFrame:
    """Return a DataFrame for ``sql``, raising an error unless it is a single read-only query.

    ``SparkSession.sql`` eagerly executes commands such as ``DROP TABLE``. The SQL is therefore validated first
    with ``DESCRIBE QUERY``, which accepts only queries and does not execute them.
    """
    query = _rewrite_table_references(session, sql)
    session.sql(f"DESCRIBE QUERY {query}")
    return session.sql(query)


def find_qualified_names(sql: str) -> list[tuple[str, re.Match[str]]]:
    """Return the lowercase name and regex match for each ``a.b`` identifier outside comments and string literals."""
    matches = [match for match in _QUALIFIED_NAME_RE.finditer(sql) if match["layer"]]
    return [
        (f"{match['layer']}.{match['table']}".replace("`", "").lower(), match)
        for match in matches
    ]


def _rewrite_table_references(session: SparkSession, sql: str) -> str:
    """Rewrite each ``layer.table`` reference to use the session's temporary view of the same name.

    Spark databases are shared across sessions, so they could support only one warehouse. A temporary view has no
    database, but its quoted name can contain a dot.
    """
    for name, match in reversed(find_qualified_names(sql)):
        if session.catalog.tableExists(f"`{name}`"):
            prefix = sql[: match.start()]
            table = match["table"]
            suffix = sql[match.end("table") :]
            if match["column"]:
                sql = f"{prefix}{table}{suffix}"
            else:
                # Add an alias so that table-qualified columns resolve, unless the query already provides one.
                aliased_sql = f"{prefix}`{name}` AS {table}{suffix}"
                sql = (
                    aliased_sql
                    if _is_parseable(session, aliased_sql)
                    else f"{prefix}`{name}`{suffix}"
                )
    return sql


def _is_parseable(session: SparkSession, sql: str) -> bool:
    try:
        session._jsparkSession.sessionState().sqlParser().parsePlan(sql)
    except ParseException:
        return False
    return True

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyward.llm import queries, statements
from tallyward.llm.boilerplate import find_boilerplate_lines, remove_boilerplate
from tests.comparison import assert_rows, assert_same_rows, fetch
from tests.llm.corpus import (
    collect_by_id,
    find_changed_columns,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan


def test_removes_lines_by_distinct_site_count_not_frequency(spark, either_route):
    rows = [
        (0, "cookies\nown story\n\n  cookies\r\npair", None, "a"),
        (1, "refrain\n" * 50 + "cookies", None, ""),
        (2, "cookies", None, "c"),
        (3, "pair\ncookies\n", None, None),
        (4, "pair\n\nCookies", None, "c"),
        (5, None, None, "a"),
        (6, "", None, "a"),
    ]
    expected = [
        (0, "own story\n\npair", 5, 2),
        (1, "refrain\n" * 49 + "refrain", 51, 1),
        (2, "", 1, 1),
        (3, "pair\n", 3, 1),
        (4, "pair\n\nCookies", 3, 0),
        (5, None, 0, 0),
        (6, "", 1, 0),
    ]
    assert_rows(
        remove_boilerplate(make_documents(spark, rows), 3).drop("lang", "source"),
        expected,
    )


def test_rows_with_null_or_duplicate_keys_are_not_merged(spark):
    rows = [
        (None, "x\none", None, "a"),
        (None, "two\nx", None, "b"),
        *[(7, "x\nthree", None, "a")] * 2,
        (7, "four"),
    ]
    expected = [(None, "one"), (None, "two"), (7, "three"), (7, "three"), (7, "four")]
    assert_rows(
        remove_boilerplate(make_documents(spark, rows), 2).select("doc_id", "text"),
        expected,
    )


def test_keeps_body_and_removes_footer_of_duplicated_articles(spark, either_route):
    # All texts are synthetic. Each edited copy differs from its original in one of two paragraphs.
    rng = random.Random(0)
    exact_body, wrapped_body, first, second = (
        generate_text(rng, num_words) for num_words in (80, 80, 40, 60)
    )
    bodies = (
        [exact_body] * 6
        + [f"menu {n}\n{wrapped_body}" for n in range(6)]
        + [f"{first}\n{second}"]
    )
    bodies += [f"{first} {n}\n{second}" for n in range(6)] + [
        f"{first}\n{second} {n}" for n in range(6)
    ]
    bodies += [
        f"{generate_text(rng, 400)}\n{first}",
        generate_text(rng, 80),
        generate_text(rng, 90),
    ]
    docs_df = make_documents(
        spark,
        [(n, f"{body}\nfooter", None, f"site{n % 6}") for n, body in enumerate(bodies)],
    )
    assert collect_by_id(remove_boilerplate(docs_df), "text") == dict(enumerate(bodies))


def test_threshold_is_exact_with_low_precision_sketches(spark):
    lines_df = spark.range(1, 901).toDF("line")
    line_sites_df = lines_df.select(
        "line",
        F.explode(F.sequence(F.col("line") * 1_000, F.col("line") * 1_001 - 1)).alias(
            "site"
        ),
    )
    rows = find_boilerplate_lines(
        line_sites_df.union(line_sites_df), min_sites=300, sketch_bits=7
    ).collect()
    assert sorted(row.line for row in rows) == list(range(300, 901))
    assert all(row.sites == row.line for row in rows if row.is_exact)
    assert any(row.sites != row.line for row in rows if not row.is_exact)
    assert not any(row.is_exact for row in rows if row.line > 800)


def test_fully_cleans_long_document_with_downstream_filter(spark):
    shared_lines = [f"shared {n}" for n in range(50_000)]
    mixed_lines = random.Random(0).sample(
        [*shared_lines, *map(str, range(50_000))], 100_000
    )
    docs_df = make_documents(
        spark,
        [
            (0, "\n".join(mixed_lines), None, "a"),
            (1, "\n".join(shared_lines), None, "b"),
        ],
    )
    expected = {0: "\n".join(filter(str.isdigit, mixed_lines)), 1: ""}
    assert (
        collect_by_id(
            remove_boilerplate(docs_df, 2).where("text != 'filtered'"), "text"
        )
        == expected
    )


def test_preserves_other_columns_and_uses_no_python_udfs(spark):
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(make_documents(spark, [(0, "text")]))
    )
    assert find_changed_columns(cleaned_df) == {"N_Lines"}
    assert not any(
        keyword in get_query_plan(cleaned_df)
        for keyword in ("Python", "Pandas", "InArrow")
    )
    assert remove_boilerplate(make_documents(spark, [])).isEmpty()


def test_rejects_min_sites_below_two(spark):
    with pytest.raises(ValueError, match="two sites"):
        remove_boilerplate(make_documents(spark, []), 1)


def test_query_matches_exact_count_sql_reference(spark, medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    expected = fetch(connection, statements.TEXTS_WITHOUT_BOILERPLATE)
    assert_same_rows(
        queries.texts_without_boilerplate(spark, medium_data).toArrow(), expected
    )

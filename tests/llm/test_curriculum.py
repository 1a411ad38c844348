from __future__ import annotations

import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm import queries, statements
from tallyward.llm.curriculum import (
    assign_cyclic_schedules,
    plan_curriculum,
    training_order,
    word_count,
)
from tallyward.session import create_local_dataframe
from tests.comparison import assert_rows, assert_same_rows, fetch
from tests.llm.corpus import (
    collect_by_id,
    find_changed_columns,
    make_documents,
    make_documents_from_texts,
    with_conflicting_columns,
)
from tests.support import settings


def build_curriculum_plan(
    spark, sizes: dict[str | None, list], schedules: list[tuple], **options
) -> DataFrame:
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    docs_df = create_local_dataframe(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, source string, words long",
    )
    schedules_df = create_local_dataframe(
        spark, schedules, "source string, weights array<double>"
    )
    return plan_curriculum(docs_df, schedules_df, F.col("words"), **options)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    docs_df = make_documents_from_texts(
        spark, [None, "", " \t", "a\x0bb\x0cc\r\nd", "no\u00a0break", "x " * 200_000]
    )
    assert collect_by_id(docs_df.withColumn("n", word_count("text")), "n") == dict(
        enumerate([0, 0, 0, 4, 1, 200_000])
    )


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents(
        spark, [(0, "", None, source) for source in ("b", None, "a", "B", "é", "a")]
    )
    expected = [("B", [5.0]), ("a", [2.0]), ("b", [1.0]), ("é", [5.0]), (None, [2.0])]
    assert_rows(assign_cyclic_schedules(docs_df, [[5], [2], [1]]), expected)


def test_iteratively_redistributes_shortfall_of_capped_sources(spark):
    sizes = {"tiny": [10], "small": [10] * 12, None: [10] * 87, "void": [0, None, -5]}
    plan_df = build_curriculum_plan(
        spark,
        sizes,
        [("tiny", [5.0]), ("small", [2.0]), (None, [1.0]), ("void", [9.0])],
    )
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    expected = [
        ("tiny", 10, 30.0, 30),
        ("small", 120, 360.0, 360),
        (None, 870, 610.0, 610),
        ("void", 0, 0.0, 0),
    ]
    assert_rows(totals_df, expected)


def test_positions_follow_inverse_cdf_of_schedule(spark):
    sizes = {"flat": [1] * 4, "rising": [1] * 4, "late": [1] * 4}
    plan_df = build_curriculum_plan(
        spark,
        sizes,
        [("flat", [1.0]), ("rising", [0.0, 2.0]), ("late", [0.0, 0.0, 4.0])],
    )
    quantiles = [1 / 8, 3 / 8, 5 / 8, 7 / 8]
    inverse_cdfs = {
        "flat": float,
        "rising": math.sqrt,
        "late": lambda q: (1 + math.sqrt(q)) / 2,
    }
    expected = [
        (source, inverse_cdf(q))
        for source, inverse_cdf in inverse_cdfs.items()
        for q in quantiles
    ]
    assert_rows(training_order(plan_df).select("source", "position"), expected)


def test_training_order_follows_weight_schedule(spark):
    rng = random.Random(0)
    sizes = {
        source: [rng.randint(1, 20) for _ in range(count)]
        for source, count in (("web", 3_000), ("books", 1_000))
    }
    samples = training_order(
        build_curriculum_plan(
            spark, sizes, [("web", [1.0, 0.0]), ("books", [0.0, 1.0])]
        )
    ).collect()
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )
    books_mask = np.repeat(
        [sample.source == "books" for sample in samples],
        [sample["size"] for sample in samples],
    )
    assert [chunk.mean() for chunk in np.array_split(books_mask, 5)] == pytest.approx(
        [0.1, 0.3, 0.5, 0.7, 0.9], abs=0.01
    )
    epochs = [sample.epoch for sample in samples if sample.source == "books"]
    assert epochs == sorted(epochs)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def collect_positions(seed: int) -> dict:
        return collect_by_id(
            build_curriculum_plan(
                spark, {"a": list(range(200))}, [("a", [1.0, 3.0])], seed=seed
            ),
            "positions",
        )

    baseline = collect_positions(0)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "37",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert collect_positions(0) == baseline
    assert collect_positions(1) != baseline


def test_samples_duplicate_rows_sequentially_and_skips_unscheduled_sources(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [(None, "two words", None, source) for source in "aaab"])
    )
    schedules_df = create_local_dataframe(
        spark, [("a", [1.0])], "source string, weights array<double>"
    )
    plan_df = plan_curriculum(docs_df, schedules_df, word_count("text"))
    assert_rows(
        plan_df.select("source", "taken"), [("a", 4), ("a", 2), ("a", 2), ("b", 0)]
    )
    assert find_changed_columns(plan_df) == {"size", "target", "taken", "positions"}
    assert training_order(plan_df).count() == 4


def test_empty_corpus_produces_empty_plan(spark):
    docs_df = make_documents(spark, [])
    assert training_order(
        plan_curriculum(
            docs_df, assign_cyclic_schedules(docs_df, [[1]]), word_count("text")
        )
    ).isEmpty()


@pytest.mark.parametrize(
    "weights", [[[1.0], [1.0]], [[-1.0]], [[math.nan]], [[1.0, None]], [[]]]
)
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="one schedule"):
        build_curriculum_plan(
            spark, {"a": [1]}, [("a", schedule) for schedule in weights]
        )


def test_query_meets_each_target_within_half_the_max_document_size(spark, medium_data):
    actual = queries.source_mix(spark, medium_data).toArrow()
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    expected = fetch(connection, statements.SOURCE_TARGETS)
    assert_same_rows(
        actual.select(["doc_id", "size", "source_size", "target"]), expected
    )

    rows = actual.to_pylist()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sampled_sizes[row["source"]] += row["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    for row in rows:
        assert row["taken"] == row["size"] * len(row["positions"]) <= 3 * row["size"]
        assert (
            abs(sampled_sizes[row["source"]] - row["target"])
            <= max_doc_sizes[row["source"]] / 2
        )

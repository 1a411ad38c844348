from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyward.llm import queries, statements
from tallyward.llm.multi_index import (
    Codebooks,
    build_index,
    calibrate,
    find_nearest_neighbours,
)
from tallyward.llm.threshold_top_k import exact_top_k, quantize
from tallyward.session import create_local_dataframe
from tests.comparison import assert_rows, assert_same_rows, fetch, collect_rows
from tests.llm.corpus import with_conflicting_columns

INVALID_EMBEDDINGS = [
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def make_embeddings(
    spark, rows: list[tuple], element_type: str = "double"
) -> DataFrame:
    return create_local_dataframe(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_knn(rows: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in query_rows:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda entry: (-entry[0], entry[1]))[:k]
        neighbours += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return neighbours


def recall(actual: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def test_all_cells_are_returned_in_summed_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(9, 3)), rng.normal(size=(9, 2)))
    query = rng.normal(size=5)
    distances = np.add.outer(
        -codebooks.first @ query[:3], -codebooks.second @ query[3:]
    )
    assert (
        list(codebooks.cells_by_distance(query))
        == np.argsort(distances.ravel()).tolist()
    )


def test_clustered_vectors_with_varying_norms_meet_recall_target_with_few_probes(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=4_000)] + rng.normal(
        0, 0.3, (4_000, 16)
    )
    rows = list(enumerate((points * rng.uniform(0.5, 2, (4_000, 1))).tolist()))
    index = build_index(make_embeddings(spark, rows))
    calibration = calibrate(index, make_embeddings(spark, rows[::20]), k=10)
    assert index.cell_sizes.sum() == len(rows)
    assert calibration.probes < np.count_nonzero(index.cell_sizes) / 2

    held_out_queries = rows[1::80]
    actual = collect_rows(
        find_nearest_neighbours(
            index, make_embeddings(spark, held_out_queries), 10, calibration.probes
        )
    )
    assert recall(actual, brute_force_knn(rows, held_out_queries, 10)) >= 0.9


def test_skewed_vectors_are_split_across_shards_and_ties_break_by_lowest_id(spark):
    rng = np.random.default_rng(2)
    duplicate_vector = (5 * rng.normal(size=9)).tolist()
    rows = [
        (vec_id, rng.normal(size=9).tolist() if vec_id % 3 else duplicate_vector)
        for vec_id in range(900)
    ]
    index = build_index(make_embeddings(spark, rows))
    assert (
        max(count for _, count in index.entries.groupBy("shard").count().collect())
        < 1.5 * index.shard_rows
    )
    assert_rows(
        find_nearest_neighbours(
            index, make_embeddings(spark, rows[:7]), 5, probes=10**6
        ),
        brute_force_knn(rows, rows[:7], 5),
    )


def test_approximate_search_skips_invalid_vectors_and_keeps_duplicate_and_short_vectors(
    spark,
):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [-1.0]), (3, [0.5, 0.5]), (3, [0.5, 0.5])]
    embeddings_df = with_conflicting_columns(
        make_embeddings(
            spark, [*rows, *INVALID_EMBEDDINGS, (905, [0.0, -0.0]), (906, [])]
        )
    )
    assert_rows(
        find_nearest_neighbours(
            build_index(embeddings_df), embeddings_df, 20, probes=1
        ),
        brute_force_knn(rows, rows, 20),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1])]])
def test_search_without_candidates_returns_empty_result(spark, rows):
    embeddings_df = make_embeddings(spark, rows, "long")
    query_df = make_embeddings(spark, [(1, [1])], "long")
    index = build_index(embeddings_df)
    assert find_nearest_neighbours(
        index, query_df, 3, calibrate(index, query_df, 3).probes
    ).isEmpty()
    assert exact_top_k(embeddings_df, query_df, 3).isEmpty()


def test_approximate_query_meets_recall_target_with_exact_scores(spark, medium_data):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{medium_data}/embeddings.parquet").to_pylist()
    ]
    full_ranking = brute_force_knn(
        rows, [row for row in rows if row[0] % 20 == 0], len(rows)
    )
    ground_truth = [row for row in full_ranking if row[1] <= 20]
    scores = {(row[0], row[2]): row[3] for row in full_ranking}
    actual = collect_rows(queries.approximate_neighbours(spark, medium_data))
    assert len(actual) == len(ground_truth)
    assert recall(actual, ground_truth) >= 0.9
    assert [row[3] for row in actual] == pytest.approx(
        [scores[row[0], row[2]] for row in actual], rel=1e-12
    )


@pytest.mark.parametrize(
    ("low", "high", "slices"),
    [(-2, 3, 2), (-500, 500, 3), (-(10**8), 10**8, 2), (0, 50, 9)],
)
def test_exact_search_matches_brute_force(spark, low, high, slices):
    rows = list(
        enumerate(np.random.default_rng(3).integers(low, high, (1_500, 7)).tolist())
    )
    query_rows = [*rows[::60], (-1, [-1] * 7), (-2, [0] * 7)]
    actual_df = exact_top_k(
        make_embeddings(spark, rows, "long"),
        make_embeddings(spark, query_rows, "long"),
        5,
        slices=slices,
    )
    assert_rows(actual_df, brute_force_knn(rows, query_rows, 5))


def test_exact_search_finds_best_match_not_top_ranked_in_any_dimension(spark):
    rows = [
        (vec_id, [100, -100] if vec_id % 2 else [-100, 100]) for vec_id in range(2_000)
    ] + [(5_000, [1, 1])]
    actual_df = exact_top_k(
        make_embeddings(spark, rows, "long"),
        make_embeddings(spark, [(-1, [1, 1])], "long"),
        2,
    )
    assert_rows(actual_df, [(-1, 1, 5_000, 2), (-1, 2, 0, 0)])


def test_exact_search_rounds_down_skips_invalid_vectors_and_keeps_zero_vectors(spark):
    rows = [(1, [0.3, -0.3]), (2, [0.0, 0.0]), (3, [1.0]), (3, [1.0]), (4, [])]
    embeddings_df = make_embeddings(
        spark, [*rows, *INVALID_EMBEDDINGS, (905, [1e30, 1.0])]
    ).withColumn("embedding", quantize("embedding", 4))
    quantized_rows = [(1, [1, -2]), (2, [0, 0]), (3, [4]), (3, [4]), (4, [])]
    embeddings_df = with_conflicting_columns(embeddings_df)
    assert_rows(
        exact_top_k(embeddings_df, embeddings_df, 10),
        brute_force_knn(quantized_rows, quantized_rows, 10),
    )


def test_exact_query_matches_duckdb(spark, medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = fetch(connection, statements.EXACT_NEIGHBOURS)
    assert_same_rows(queries.exact_neighbours(spark, medium_data).toArrow(), expected)

from __future__ import annotations

import hashlib
import random
from collections import Counter
from datetime import date
from itertools import combinations, groupby

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyward.functions.values import nulls_last
from tallyward.operators import ordering, sampling, sieve, sizes, skew, timeseries
from tallyward.operators.graph import connected_components
from tallyward.operators.similarity import (
    MIN_SEGMENTS,
    MAX_SEGMENTS,
    pairs_within_two_edits,
)
from tallyward.session import create_local_dataframe
from tallyward.sources.scratch import materialize
from tests.brute_force import edit_distance
from tests.comparison import assert_rows, collect_rows
from tests.support import get_query_plan, settings

# Two hot keys, one of them null, plus small groups. Values are sparse, so gaps span several blocks.
GROUP_SIZES = {"hot": 90, None: 40, "few": 3, "one": 1}
SERIES = [
    (group, step, step if step % 17 == 2 else None)
    for group, size in GROUP_SIZES.items()
    for step in range(size)
]


@pytest.fixture
def series(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield materialize(
            create_local_dataframe(
                spark, SERIES, "group string, step int, value int"
            ).repartition(4)
        )


def largest_task_share(df, group: str) -> float:
    partition_counts = Counter(
        partition_id
        for name, partition_id in collect_rows(
            df.select("group", F.spark_partition_id())
        )
        if name == group
    )
    return max(partition_counts.values()) / partition_counts.total()


def make_md5_sort_key(label: str):
    return lambda key: hashlib.md5(
        f"{sampling.DEFAULT_SEED}:{label}:{key}".encode()
    ).hexdigest()


def test_rows_are_numbered_within_their_groups(series, either_route):
    numbered = ordering.with_row_number(series, [F.desc("step")], "n", by=["group"])
    assert_rows(
        numbered,
        [
            (group, step, value, GROUP_SIZES[group] - step)
            for group, step, value in SERIES
        ],
    )


def test_identical_rows_get_consecutive_ids(series):
    sorted_values = sorted(
        (value for _, _, value in SERIES), key=lambda value: (value is None, value)
    )
    with_ids = ordering.assign_ids(
        series.select("value"), nulls_last(["value"]), "id", "H", 2
    )
    assert_rows(
        with_ids,
        [(f"H{number:02}", value) for number, value in enumerate(sorted_values, 1)],
    )


def test_large_group_of_duplicates_is_numbered_across_tasks(spark):
    duplicates = materialize(
        spark.range(0, 4_000, 1, 8).select(F.lit("same").alias("value"))
    )
    assert len(ordering.with_row_number(duplicates, ["value"], "n").inputFiles()) > 1


@pytest.mark.parametrize("reach", [1, 7])
def test_rolling_windows_span_block_boundaries(series, either_route, reach):
    def build_rolling_sum(window):
        return {"recent": F.sum("step").over(window.rowsBetween(-reach, 0))}

    expected = [
        (*row, sum(range(max(0, row[1] - reach), row[1] + 1))) for row in SERIES
    ]
    assert_rows(
        ordering.with_lookback_columns(
            series, ["group"], ["step"], build_rolling_sum, reach
        ),
        expected,
    )


def test_forward_fill_fills_gaps_of_any_length_within_each_group(series, either_route):
    expected = []
    for _, rows in groupby(SERIES, lambda row: row[0]):
        last_value = None
        for row in rows:
            last_value = last_value if row[2] is None else row[2]
            expected.append((*row, last_value))
    assert_rows(
        ordering.forward_fill(series, F.col("value"), ["step"], "filled", by=["group"]),
        expected,
    )


def test_top_row_per_key_sorts_nulls_last(series):
    top_rows = ordering.top_row_per_key(
        series, ["group"], ["step"], [F.col("value"), F.col("step")]
    )
    assert_rows(top_rows, [("hot", 2), (None, 2), ("few", 2), ("one", 0)])


def test_group_totals_are_added_to_every_row(series, either_route):
    with_totals = skew.with_group_totals(series, ["group"], {"size": F.count("*")})
    assert_rows(with_totals, [(*row, GROUP_SIZES[row[0]]) for row in SERIES])


def test_only_oversized_groups_are_detected_as_hot(series, large_routes):
    assert_rows(
        skew.detect_hot_groups(series, ["group"])
        .inside(series)
        .select("group")
        .distinct(),
        [("hot",), (None,)],
    )
    assert skew.detect_hot_groups(series, ["group", "step"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, series, large_routes, how):
    lookup = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("few", 3), (None, 4)],
        "group string, extra int",
    )
    assert_rows(
        skew.lookup_join(series, lookup, ["group"], how),
        series.join(lookup, "group", how),
    )


@pytest.mark.parametrize("most_words", [1, sieve.MOST_WORDS])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_regardless_of_filter_saturation(
    spark, series, monkeypatch, how, most_words
):
    monkeypatch.setattr(sieve, "MOST_WORDS", most_words)
    lookup_rows = [
        (2, 1),
        (2, 2),
        (36, 3),
        (None, 4),
        *[(unmatched_key, 5) for unmatched_key in range(100, 400)],
    ]
    lookup = create_local_dataframe(spark, lookup_rows, "value int, extra int")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            sieve.sparse_join(series, lookup, ["value"], how),
            series.join(lookup, "value", how),
        )


def test_hot_key_join_is_distributed_across_tasks(spark, series, large_routes):
    joined = skew.lookup_join(
        series,
        create_local_dataframe(spark, [("hot", 1)], "group string, extra int"),
        ["group"],
    )
    assert largest_task_share(joined, "hot") < 0.6


def test_lookup_with_duplicate_keys_fans_out_across_tasks(spark, series, large_routes):
    df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("few", 3), (None, 4), ("absent", 5)],
        "group string, id int",
    )
    joined = skew.FanoutLookup(series, ["group"]).attach(df)
    assert_rows(joined, df.join(series, "group", "left"))
    assert largest_task_share(joined, "hot") < 0.6


@pytest.fixture(scope="module")
def copies(spark):
    """Materialize three million identical rows, which compress to a few kilobytes."""
    return materialize(
        spark.range(0, 3_000_000, 1, 8).select(
            F.lit("hot").alias("group"), F.lit(1).alias("value")
        )
    )


def test_hot_key_is_split_regardless_of_compressed_size(copies):
    assert sizes.estimated_bytes(copies) < 100_000
    numbered = ordering.with_row_number(copies, ["value"], "n", by=["group"])
    assert "Union" in get_query_plan(numbered)
    assert numbered.agg(F.max("n"), F.sum("n")).first() == (
        3_000_000,
        sum(range(3_000_001)),
    )


def test_large_lookup_is_not_broadcast_regardless_of_compressed_size(spark, copies):
    assert sizes.is_auto_broadcastable(copies) and not sizes.fits_broadcast(copies)
    df = create_local_dataframe(
        spark, [("hot", 1), ("other", 2)], "group string, id int"
    )
    joined = skew.FanoutLookup(copies, ["group"]).attach(df)
    assert "SortMergeJoin Inner" in get_query_plan(joined)
    assert_rows(joined.groupBy("id").count(), [(1, 3_000_000), (2, 1)])


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_all_hot_keys_are_salted_regardless_of_count(spark, large_routes, threshold):
    df = spark.range(0, 30_000, 1, 4).withColumn("key", F.col("id") % 1_500)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        salted_keys = (
            skew.detect_hot_groups(df, ["key"])
            .dealt(df, F.spark_partition_id())
            .select("key", "_salt")
            .distinct()
        )
        assert salted_keys.count() == 4 * 1_500


def test_tiled_join_distributes_hot_key_across_tasks(spark):
    left = materialize(
        spark.range(9_000).select(F.lit("hot").alias("group"), F.col("id").alias("a"))
    )
    pairs = skew.tiled_join(left, left.toDF("group", "b").limit(20), ["group"])
    assert pairs.distinct().count() == pairs.count() == 180_000
    assert largest_task_share(pairs, "hot") < 0.3


def test_lookup_join_rejects_join_type_that_could_drop_or_duplicate_rows(series):
    with pytest.raises(ValueError, match="full"):
        skew.lookup_join(series, series, ["group"], "full")


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(300, leaf) for leaf in range(200, 260)],
        (400, 400),
        (501, 500),
        (500, 501),
    ]
    expected = [
        *[(node, 0) for node in range(1, 100)],
        *[(node, 200) for node in [*range(201, 260), 300]],
        (501, 500),
    ]
    graph = create_local_dataframe(spark, [*edges, (None, 600)], "a int, b int")
    assert_rows(connected_components(graph, "a", "b"), expected)


@pytest.mark.parametrize("segments", range(MIN_SEGMENTS, MAX_SEGMENTS + 1))
def test_edit_distance_join_matches_brute_force(spark, segments):
    rng = random.Random(3)
    rows = []
    for key in range(240):
        name = rng.choice(["", "ab", "abab", "anna lee", "zoé \U0001d49cnderson-abbas"])
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "b", "é"])
                + name[pos + rng.randrange(2) :]
            )
        rows.append((key, name, key % 2))
    distances = [
        (a[0], b[0], edit_distance(a[1], b[1]))
        for a, b in combinations(rows, 2)
        if a[2] == b[2]
    ]
    names = create_local_dataframe(
        spark,
        [*rows, (998, None, 0), (999, "ab", None)],
        "id int, name string, born int",
    )
    actual = pairs_within_two_edits(names, "id", "name", ["born"], segments)
    assert_rows(actual, [pair for pair in distances if pair[2] <= 2])


def test_edit_distance_join_matches_duckdb_for_many_names_with_same_surname(spark):
    rng = random.Random(4)
    names = [
        "".join(rng.choices("abcdefghijkl", k=6)) + " tremblay" for _ in range(3_000)
    ]
    people = create_local_dataframe(
        spark,
        [(key, name, 0) for key, name in enumerate(names)],
        "id int, name string, born int",
    )
    conn = duckdb.connect()
    conn.register("people", people.toArrow())
    pairs_sql = "SELECT a.id, b.id, levenshtein(a.name, b.name) AS d FROM people a, people b WHERE a.id < b.id AND d < 3"
    assert_rows(
        pairs_within_two_edits(people, "id", "name", ["born"]),
        conn.sql(pairs_sql).fetchall(),
    )


@pytest.mark.parametrize(("k", "null_keys"), [(3, 1), (3, 20_000), (500, 1)])
def test_exact_sample_selects_smallest_hashes(spark, k, null_keys):
    keys = [f"K{number}" for number in range(50)] * 2
    df = create_local_dataframe(
        spark, [(key,) for key in keys + [None] * null_keys], "key string"
    ).repartition(3)
    expected = enumerate(sorted(keys, key=make_md5_sort_key("audit"))[:k], 1)
    assert_rows(sampling.sample_exact(df, "key", k, label="audit"), expected)


@pytest.mark.parametrize("distinct_keys", [2, 40, 50_000])
def test_distinct_key_sample_is_exact_regardless_of_duplicates(spark, distinct_keys):
    sample_sizes = {"first": 3, "second": 1}
    sampled_keys = sampling.sample_distinct_keys(
        spark.range(50_000), F.col("id") % distinct_keys, sample_sizes
    )
    expected = [
        (label, key, rank)
        for label, count in sample_sizes.items()
        for rank, key in enumerate(
            sorted(range(distinct_keys), key=make_md5_sort_key(label))[:count], 1
        )
    ]
    assert_rows(sampled_keys, expected)


def test_fill_daily_records_source_date(spark):
    points = [
        ("a", date(2026, 1, 1), 1.0),
        ("a", date(2026, 1, 3), 3.0),
        ("b", date(2026, 1, 2), 9.0),
    ]
    df = create_local_dataframe(spark, points, "series string, day date, value double")
    filled = timeseries.fill_daily(df, "day", ["series"], horizon=1)
    assert_rows(
        filled.select(
            "series", F.day("day"), "value", F.day("source_date"), "is_carried_forward"
        ),
        [
            ("a", 1, 1.0, 1, False),
            ("a", 2, 1.0, 1, True),
            ("a", 3, 3.0, 3, False),
            ("a", 4, 3.0, 3, True),
            ("b", 2, 9.0, 2, False),
            ("b", 3, 9.0, 2, True),
        ],
    )


def test_bounded_tasks_keeps_smaller_limits_and_restores_config(spark):
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with settings(spark, {max_bytes_key: "1k"}):
        original_conf = spark.conf.getAll
        with pytest.raises(InterruptedError), sizes.bounded_tasks(
            spark, [spark.range(10**10)]
        ):
            assert (spark.conf.get(max_bytes_key), spark.conf.get(advisory_key)) == (
                "1024",
                str(sizes.DEFAULT_TASK_BYTES),
            )
            assert (
                int(
                    spark.conf.get(
                        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
                    )
                )
                > 1_000
            )
            raise InterruptedError
        assert spark.conf.getAll == original_conf

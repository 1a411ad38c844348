from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from tallyward.sources.scratch import materialize
from tests.llm.corpus import (
    collect_by_id,
    find_changed_columns,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import settings

FOOTER = "the onre inger stan"


@pytest.fixture(scope="module")
def stages(spark) -> dict[str, DataFrame]:
    """Return the input and each stage's output for a corpus that exercises every filter."""
    rng = random.Random(0)
    languages = ["aa", "bb", "cc"]
    rows = [
        (
            n,
            f"{generate_text(rng, 100, languages[n % 3])}\n{FOOTER}",
            languages[n % 3],
            f"site{n % 6}",
        )
        for n in range(60)
    ]
    rows += [
        (100, None, "aa", "site0"),
        (101, "123 456", None, "site0"),
        (
            102,
            " ".join(generate_text(rng, 80, lang) for lang in languages),
            None,
            "site0",
        ),
        (103, FOOTER, "aa", "site0"),
        (104, rows[0][1], "aa", "site1"),
        (105, f"reon {rows[3][1]}", "aa", "site1"),
        rows[5],
        (None, generate_text(rng, 3_000, "bb"), None, None),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, "unused"))
    return results


def ids(df: DataFrame) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_filter_removes_only_targeted_documents(stages):
    assert set(ids(stages["input"]) - ids(stages["language_id"])) == {100, 101, 102}
    assert set(ids(stages["language_id"]) - ids(stages["line_dedup"])) == {103}
    assert ids(stages["line_dedup"]) - ids(stages["near_dedup"]) == Counter(
        [104, 105, 5]
    )


@pytest.mark.parametrize("heading_words", [0, 3], ids=["exact copies", "near copies"])
def test_cross_source_deduplication_keeps_one_intact_copy(spark, heading_words):
    # The article and the other pages are synthetic.
    rng = random.Random(1)
    article = "\n".join(generate_text(rng, 60) for _ in range(3))
    bodies = [f"{generate_text(rng, heading_words)}\n{article}" for _ in range(6)] + [
        generate_text(rng, 100) for _ in range(12)
    ]
    docs = make_documents(
        spark,
        [
            (n, f"{body}\n{FOOTER}", "aa", f"site{n % 6}")
            for n, body in enumerate(bodies)
        ],
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, "unused"))
    assert collect_by_id(results["near_dedup"], "text") == {
        n: bodies[n] for n in (0, *range(6, 18))
    }
    assert set(ids(results["bpe_encode"])) & set(range(6)) == {0}


def test_updates_language_text_and_length_columns(stages):
    assert collect_by_id(stages["language_id"], "lang")[None] == "bb"
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text)
        for row in stages["line_dedup"].collect()
    )


def test_source_mix_upsamples_and_downsamples_by_weight(stages):
    before, after = (
        Counter(row.source for row in stages[name].collect())
        for name in ("near_dedup", "source_mix")
    )
    assert after["site0"] > 2 * before["site0"]
    assert 0 < after["site2"] < before["site2"]
    assert max(ids(stages["source_mix"]).values()) == 3


def test_every_sampled_row_is_encoded_and_round_trips(stages):
    assert ids(stages["bpe_encode"]) == ids(stages["source_mix"])
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in stages["bpe_encode"].collect()
    )


@pytest.mark.parametrize(
    "stored", [True, False], ids=["read from files", "handed over"]
)
def test_encoding_preserves_source_mix_training_order(spark, tmp_path, stored):
    # The synthetic texts vary in length, so a scan that bin-packs files by size reorders them.
    rng = random.Random(2)
    docs = materialize(
        make_documents(
            spark,
            [
                (n, generate_text(rng, rng.randint(5, 200)), "aa", f"s{n % 3}")
                for n in range(90)
            ],
        )
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = corpus_pipeline.mix_sources(spark, docs, "unused")
        expected = [row.doc_id for row in mixed_df.collect()]
        if stored:
            mixed_df.write.option("maxRecordsPerFile", 4).parquet(str(tmp_path / "mix"))
            mixed_df = spark.read.parquet(str(tmp_path / "mix"))
            assert [row.doc_id for row in mixed_df.collect()] != expected
        tokens_df = materialize(
            corpus_pipeline.encode_tokens(spark, mixed_df, "unused")
        )
    assert tokens_df.count() == len(expected)
    assert collect_by_id(tokens_df, "doc_id", "training_order") == dict(
        enumerate(expected, 1)
    )


def test_all_stages_except_last_preserve_input_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes
        assert not find_changed_columns(stages[name])


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", 0),
        ("line_dedup", 3),
        ("near_dedup", 1),
        ("source_mix", 0),
        ("bpe_encode", 3),
    ],
)
def test_each_stage_handles_null_rows_and_empty_input(spark, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = make_documents(spark, [(None, None), (None, None), (1, "")]).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    assert stage(spark, docs, "unused").toArrow().num_rows == kept
    assert stage(spark, docs.limit(0), "unused").isEmpty()


def test_pipeline_runs_end_to_end_on_input_directory(spark, small_data):
    tokens_df = corpus_pipeline.run(spark, small_data)
    assert tokens_df.count() == tokens_df.filter("round_trips").count() > 100

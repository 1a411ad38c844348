from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyward.llm import queries
from tallyward.llm.language import (
    MAX_LANGUAGES,
    LanguageModel,
    ChunkLikelihoods,
    estimate_proportions,
    identify_languages,
    train_language_model,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    find_changed_columns,
    make_documents,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = random.Random(0)
    labelled_rows = [
        (0, generate_text(rng, 300, lang), lang)
        for lang in SYLLABLES
        for _ in range(10)
    ]
    return train_language_model(
        make_documents(
            spark,
            [*labelled_rows, (1, None, "xx"), (2, "123", "yy"), (3, "no label", None)],
        )
    )


def detect_language_mixture(
    spark, model, word_counts: dict[str, int], **options
) -> dict[str, float]:
    text = " ".join(
        generate_text(random.Random(1), count, lang)
        for lang, count in word_counts.items()
    )
    return dict(
        identify_languages(make_documents_from_texts(spark, [text]), model, **options)
        .first()
        .languages
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == tuple(SYLLABLES)


def test_identifies_unseen_texts_regardless_of_case_and_length(spark, model):
    rng = random.Random(2)
    cases = [
        (generate_text(rng, num_words, lang), lang)
        for lang in SYLLABLES
        for num_words in (4, 80)
    ]
    cases += [(text.upper(), lang) for text, lang in cases]
    predictions_df = identify_languages(
        make_documents_from_texts(spark, [text for text, _ in cases]), model
    )
    assert collect_by_id(predictions_df, "lang_pred") == dict(
        enumerate(lang for _, lang in cases)
    )
    assert min(collect_by_id(predictions_df, "score").values()) > 0.99


def test_estimates_language_proportions_of_mixed_text(spark, model):
    word_counts = {"aa": 100, "bb": 500, "dd": 300}
    char_counts = {
        lang: len(generate_text(random.Random(1), count, lang))
        for lang, count in word_counts.items()
    }
    proportions = detect_language_mixture(spark, model, word_counts)
    assert list(proportions) == ["bb", "dd", "aa"]
    expected = {
        lang: count / sum(char_counts.values()) for lang, count in char_counts.items()
    }
    assert proportions == pytest.approx(expected, abs=0.02)


def test_penalty_controls_detection_of_short_foreign_passages(spark, model):
    assert set(detect_language_mixture(spark, model, {"aa": 400, "cc": 12})) == {
        "aa",
        "cc",
    }
    assert detect_language_mixture(
        spark, model, {"aa": 400, "cc": 12}, penalty=500.0
    ) == {"aa": 1.0}


def test_long_text_is_not_truncated(spark, model):
    assert list(
        detect_language_mixture(spark, model, {"aa": 150_000, "cc": 200_000})
    ) == ["cc", "aa"]


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(0).random((200, 2)) ** [3, 2]
    grid = np.linspace(0, 1, 1001)
    expected = grid[np.log(likelihoods @ [grid, 1 - grid]).sum(axis=0).argmax()]
    proportions = estimate_proportions(
        ChunkLikelihoods(likelihoods, np.array([200])), np.ones((1, 2))
    )
    assert proportions[0, 0] == pytest.approx(expected, abs=0.005)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = identify_languages(
        make_documents_from_texts(spark, [None, "", " 12 !? ²", "👩"]), model
    )
    assert_rows(
        predictions_df.select("lang_pred", "score", "languages"), [("und", 0.0, [])] * 4
    )


def test_predictions_are_independent_of_partitioning(spark, model):
    rng = random.Random(3)
    texts = [
        " ".join(generate_text(rng, rng.randint(0, 9), lang) for lang in SYLLABLES)
        for _ in range(30)
    ] + ["e", None, "i"]
    docs_df = make_documents_from_texts(spark, texts)
    assert_rows(
        identify_languages(docs_df.coalesce(1), model),
        identify_languages(docs_df.repartition(8), model),
    )


def test_tie_resolves_to_lowest_language_code_with_half_score(spark):
    docs_df = make_documents(
        spark, [(None, "same words", "b"), (None, "same words", "a")]
    )
    assert_rows(
        identify_languages(docs_df, train_language_model(docs_df)).select(
            "lang_pred", "score"
        ),
        [("a", 0.5)] * 2,
    )


def test_empty_model_predicts_undetermined_and_preserves_other_columns(spark, model):
    empty_df = make_documents(spark, [])
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_from_texts(spark, ["text"])),
        train_language_model(empty_df),
    )
    assert predictions_df.first().lang_pred == "und"
    assert find_changed_columns(predictions_df) == {"lang_pred", "score", "languages"}
    assert identify_languages(empty_df, model).isEmpty()


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            make_documents(
                spark, [(n, "text", str(n)) for n in range(MAX_LANGUAGES + 2)]
            ).coalesce(1)
        )


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    }
    rows = queries.document_languages(spark, medium_data).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )

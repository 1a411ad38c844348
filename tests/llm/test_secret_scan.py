"""All credentials in these tests are fake and grant no access."""

from __future__ import annotations

import random
import string
from hashlib import sha256

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyward.llm.secret_candidates import iter_candidates
from tallyward.llm.secret_features import FEATURES, FeatureExtractor, build_dictionary
from tallyward.llm.secret_scan import SecretFilter, scan_secrets, train_secret_filter
from tallyward.session import create_local_dataframe
from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_documents,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)
WORDS = frozenset(
    "your secret goes here insert token value change this example handler factory".split()
)
FAKE_KEY = "q7Zr2Lx9Vb4Nm8Kc1Td6Hs3Wp5Gy0Fj"


def generate_labelled_findings(seed: int, count: int) -> list[tuple]:
    """Generate true positives, plus false positives identifiable by value, preceding word or path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        name = rng.choice(["api_key", "token", "password"])
        path = "app/config.py"
        is_secret = rng.random() < 0.4
        if not is_secret:
            match rng.randrange(3):
                case 0:
                    value = "_".join(rng.sample(sorted(WORDS), 4))
                case 1:
                    name = rng.choice(["checksum", "commit"])
                case 2:
                    path = "tests/fixtures.py"
        rows.append(
            (
                path,
                f'{generate_text(rng, 3)} {name} = "',
                value,
                f'" {generate_text(rng, 3)}',
                is_secret,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark) -> SecretFilter:
    edge_cases = [(None, None, None, None, False), ("x", "", "unreviewed", "", None)]
    return train_secret_filter(
        create_local_dataframe(
            spark, generate_labelled_findings(0, 1_200) + edge_cases, LABELLED_SCHEMA
        ),
        WORDS,
        max_findings=1_000,
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('DB_PASSWORD: "hunter2!"', [("assignment", "hunter2!")]),
        ("colour = turquoise, token = short", []),
        ("https://example.com/?page=2&token=abc123xyz", [("assignment", "abc123xyz")]),
        ("postgres://admin:s3cr3t@db.example.com/app", [("url_password", "s3cr3t")]),
        (f"Bearer {FAKE_KEY}. Next", [("opaque_string", FAKE_KEY)]),
        (f"api_key='{FAKE_KEY}'", [("assignment", FAKE_KEY)]),
        (
            "-----BEGIN PRIVATE KEY-----\nbWFkZQ\ndXA=\n-----END PRIVATE KEY-----",
            [("private_key", "bWFkZQ\ndXA=")],
        ),
        (
            "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\nbWFkZQ\n-----END",
            [("private_key", "bWFkZQ")],
        ),
        ("redis://:s3cr3t@cache.example.com", [("url_password", "s3cr3t")]),
        (
            'password = "tall blue; horse 9", user = "me"',
            [("assignment", "tall blue; horse 9")],
        ),
        ("password = 'unclosed and so on", [("assignment", "unclosed")]),
    ],
)
def test_rules_report_each_candidate_once(text, expected):
    assert [
        (rule, text[start:end]) for rule, start, end, *_ in iter_candidates(text)
    ] == expected


def test_features_measure_length_transitions_and_dictionary_coverage():
    finding = {"path": "", "before": "key = '", "candidate": "YourToken42", "after": ""}
    features = dict(
        zip(FEATURES, FeatureExtractor(WORDS, [], []).features(finding), strict=True)
    )
    expected = {
        "length": 11,
        "class_transitions": 0.4,
        "dictionary_coverage": 9 / 11,
        "is_assigned": 1,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_evidence_excludes_spuriously_correlated_words():
    rows = generate_labelled_findings(0, 1_200)
    findings = [
        dict(zip(("path", "before", "candidate", "after"), row)) for row in rows
    ]
    _, before, after = FeatureExtractor(
        WORDS, findings, [row[-1] for row in rows]
    ).evidence
    assert before["checksum"] < 0 and before["commit"] < 0
    assert (
        before.keys() <= {"checksum", "commit", "api", "key", "token", "password"}
        and not after
    )


def test_dictionary_contains_most_frequent_repeated_words(spark):
    docs = make_documents_from_texts(
        spark, ["Alpha alpha, ALPHA gamma beta", None, "beta gamma once the the"]
    )
    assert build_dictionary(docs, size=2) == {"alpha", "beta"}


def test_random_forest_is_accurate_on_held_out_findings(spark, model):
    scored = model.score(
        create_local_dataframe(
            spark, generate_labelled_findings(1, 500), LABELLED_SCHEMA
        )
    ).collect()
    assert (
        sum((row.score >= 0.5) == row.is_secret for row in scored) / len(scored) > 0.98
    )


def test_filters_false_positives_by_value_context_and_path(spark, model):
    line = f'é {generate_text(random.Random(0), 200_000)} token = "{FAKE_KEY}"'
    start = -len(FAKE_KEY) - 1
    rows = [
        (1, line, None, "app/config.py"),
        (2, 'token = "insert_your_token_here"', None, "app/config.py"),
        (3, f'checksum = "{FAKE_KEY}"', None, "app/config.py"),
        (4, f'token = "{FAKE_KEY}"', None, "tests/fixtures.py"),
    ]
    findings_df = scan_secrets(make_documents(spark, rows), model).drop("path", "score")
    span = len(line) + start, len(line) - 1
    assert_rows(
        findings_df,
        [(1, "assignment", *span, FAKE_KEY[:4], sha256(FAKE_KEY.encode()).hexdigest())],
    )


def test_scan_handles_nulls_duplicates_conflicting_columns_and_empty_input(
    spark, model
):
    docs = make_documents(
        spark,
        [
            (1, None),
            (2, ""),
            *[(None, f'password = "{FAKE_KEY}"', None, "app/config.py")] * 2,
        ],
    )
    assert_rows(
        scan_secrets(with_conflicting_columns(docs), model).select("doc_id", "start"),
        [(None, 12)] * 2,
    )
    assert scan_secrets(make_documents(spark, []), model).isEmpty()


def test_untrained_filter_keeps_every_candidate(spark):
    untrained_model = train_secret_filter(
        create_local_dataframe(spark, [], LABELLED_SCHEMA),
        build_dictionary(make_documents(spark, [])),
    )
    findings_df = scan_secrets(
        make_documents_from_texts(spark, ["token = changeme"]),
        untrained_model,
        min_score=1.0,
    )
    assert_rows(findings_df.select("path", "preview", "score"), [(None, "c", 1.0)])


def test_filter_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    findings_df = create_local_dataframe(
        spark, generate_labelled_findings(3, 40), LABELLED_SCHEMA
    )
    assert (
        len(train_secret_filter(findings_df, WORDS).score(findings_df).collect()) == 40
    )

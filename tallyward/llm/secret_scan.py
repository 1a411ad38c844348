"""Scan documents for leaked credentials, using a random forest to filter out false positives from the rules."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.batches import Columns, with_computed_columns
from tallyward.llm.columns import sanitize_text
from tallyward.llm.secret_candidates import find_candidates
from tallyward.llm.secret_features import FeatureExtractor
from tallyward.sources.scratch import materialize, create_scratch_dir

MAX_TRAINING_FINDINGS = 20_000
NUM_TREES = 40
TREE_DEPTH = 10
UNMASKED_CHARACTERS = 4

_FINDING_COLUMNS = ("path", "before", "candidate", "after")


@dataclass(frozen=True)
class SecretFilter:
    """False-positive filter. If the labels lacked either class, ``forest`` is None and every finding passes."""

    reader: FeatureExtractor
    forest: RandomForestClassificationModel | None

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that the finding is a real secret."""
        if self.forest is None:
            return findings.withColumn("score", F.lit(1.0))
        predictions = self.forest.transform(_with_features(findings, self.reader))
        return predictions.select(
            *findings.columns, vector_to_array("probability")[1].alias("score")
        )


def train_secret_filter(
    labelled_df: DataFrame,
    dictionary: frozenset[str],
    max_findings: int = MAX_TRAINING_FINDINGS,
    seed: int = 0,
) -> SecretFilter:
    """Train the random forest on ``find_candidates`` rows labelled with ``is_secret``.

    Uses at most ``max_findings`` distinct rows, sampled by hash for reproducibility. Unlabelled rows are dropped,
    and other nulls are treated as empty strings.
    """
    df = labelled_df.filter(F.col("is_secret").isNotNull())
    df = df.select(
        *[sanitize_text(name).alias(name) for name in _FINDING_COLUMNS],
        F.col("is_secret").cast("boolean"),
    ).distinct()
    sample = materialize(
        df.orderBy(F.xxhash64(F.lit(seed), *df.columns)).limit(max_findings)
    )
    findings = sample.toArrow().to_pylist()
    labels = [finding["is_secret"] for finding in findings]
    extractor = FeatureExtractor(dictionary, findings, labels)
    if len(set(labels)) < 2:
        return SecretFilter(extractor, None)
    train_df = _with_features(sample, extractor).select(
        "features", F.col("is_secret").cast("double").alias("label")
    )
    classifier = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=TREE_DEPTH, seed=seed
    )
    # Save and reload to drop the training summary. It references the session, which cannot be serialized to tasks
    # once it has observed a query.
    path = f"{create_scratch_dir(labelled_df.sparkSession, 'forest')}/model"
    classifier.fit(materialize(train_df)).save(path)
    return SecretFilter(extractor, RandomForestClassificationModel.load(path))


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    min_score: float = 0.5,
    *,
    key: str = "doc_id",
    text: str = "text",
    path: str = "source",
) -> DataFrame:
    """Scan each full text without a shuffle and return one row per likely secret, omitting the secret itself.

    The output has ``doc_id``, ``path``, ``rule``, ``start`` and ``end`` (zero-based code point offsets), a ``preview``
    of at most a fifth of the secret, a SHA-256 ``fingerprint`` for grouping duplicates, and the ``score``.
    The ``min_score`` threshold is inclusive.

    Null texts, empty texts and empty input produce no findings. Null keys and paths are passed through, duplicate
    rows produce duplicate findings, and other columns are ignored.
    """
    scored = model.score(find_candidates(docs, key, text, path)).filter(
        F.col("score") >= min_score
    )
    preview_length = F.least(
        F.lit(UNMASKED_CHARACTERS), F.floor(F.length("candidate") / 5).cast("int")
    )
    preview = F.left("candidate", preview_length).alias("preview")
    fingerprint = F.sha2("candidate", 256).alias("fingerprint")
    return scored.select(
        "doc_id", "path", "rule", "start", "end", preview, fingerprint, "score"
    )


def _with_features(findings: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    broadcast_extractor = findings.sparkSession.sparkContext.broadcast(extractor)

    def extract_features(batch: pa.Array) -> Columns:
        return [
            [
                broadcast_extractor.value.features(finding)
                for finding in batch.to_pylist()
            ]
        ]

    finding_struct = F.struct(
        *[sanitize_text(name).alias(name) for name in _FINDING_COLUMNS]
    )
    features_df = with_computed_columns(
        findings, finding_struct, "features array<double>", extract_features
    )
    return features_df.withColumn("features", array_to_vector("features"))

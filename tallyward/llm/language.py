"""Language identification that models each document as a mixture of languages.

A text is split into chunks of a few words, each assumed to be monolingual, with a likelihood computed from its
character n-grams. Expectation-maximisation estimates the language proportions, and a language is added to the
document's set only if it improves the likelihood by more than a penalty. The approach follows Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slices,
    with_computed_columns,
)
from tallyward.llm.columns import sanitize_text
from tallyward.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
CHUNK_CHARACTERS = 32
# The model is a matrix of languages by n-gram buckets. These two limits cap it, and its broadcast, at 128 MiB.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

_NUM_BUCKETS = 1 << BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smooth each language with the mean of all languages, so a single foreign n-gram cannot rule it out.
_SMOOTHING_WEIGHT = 0.01
_UNSEEN_PROBABILITY = 1e-7
_MIN_LOG_RATIO = -60.0
_TOLERANCE = 1e-4
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language codes and the log-probability of each n-gram bucket per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Train a model from the n-gram counts of labelled documents. Each task emits one count per language and bucket.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time. Empty input
    produces a model with no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled_docs = docs.filter(F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), sanitize_text(text).alias("text")
    )
    partial_counts = map_batches(
        labelled_docs, "lang string, bucket int, count long", _count_ngrams
    )
    profiles = materialize(
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("bucket", "count")).alias("counts"))
    )
    if profiles.count() > MAX_LANGUAGES:
        raise ValueError(f"{lang} holds more than {MAX_LANGUAGES} languages")
    profile_table = profiles.toArrow().sort_by("lang")
    probabilities = np.zeros((len(profile_table), _NUM_BUCKETS), np.float32)
    for row, profile in zip(probabilities, profile_table["counts"]):
        buckets, counts = (column.to_numpy() for column in profile.values.flatten())
        row[buckets] = counts / counts.sum()
    probabilities += (
        _SMOOTHING_WEIGHT * probabilities.sum(axis=0) / max(len(probabilities), 1)
        + _UNSEEN_PROBABILITY
    )
    return LanguageModel(
        tuple(profile_table["lang"].to_pylist()), np.log(probabilities)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 8.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages``, using the full text and no other columns. Does not shuffle.

    ``languages`` lists the selected languages and their proportions in descending order, with ties broken by
    ascending code. ``lang_pred`` is the first entry. ``score`` is its proportion, discounted by the probability that
    the text is in an unselected language. Each additional language must improve the log-likelihood by ``penalty``
    plus half the log of the chunk count.

    A text that is null or has no letters gets ``und``, 0 and no languages, as does every text if the model is empty.
    All rows are preserved, including duplicates, and existing columns with the three output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        sanitize_text(text),
        _RESULT_SCHEMA,
        lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
    )


@dataclass(frozen=True)
class ChunkLikelihoods:
    """Per-language likelihoods of each chunk, relative to that chunk's maximum, and the chunk count per document."""

    likelihoods: np.ndarray
    counts: np.ndarray

    def of(self, doc_indices: np.ndarray) -> ChunkLikelihoods:
        return ChunkLikelihoods(
            self.likelihoods[
                concat_ranges(
                    lengths_to_offsets(self.counts)[doc_indices],
                    self.counts[doc_indices],
                )
            ],
            self.counts[doc_indices],
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-chunk values, or rows of values, by document."""
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1])

    def weighted(self, proportions: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(proportions, self.counts, axis=0)

    def log_likelihood(self, proportions: np.ndarray) -> np.ndarray:
        return self.sums(np.log(self.weighted(proportions).sum(axis=1)))


def estimate_proportions(
    chunks: ChunkLikelihoods, language_mask: np.ndarray
) -> np.ndarray:
    """Run EM to convergence to estimate each document's proportions of the languages in ``language_mask``."""
    proportions = language_mask / language_mask.sum(axis=1, keepdims=True)
    active_indices = np.arange(len(proportions))
    while len(active_indices):
        active_chunks = chunks.of(active_indices)
        weighted = active_chunks.weighted(proportions[active_indices])
        updated = (
            active_chunks.sums(weighted / weighted.sum(axis=1, keepdims=True))
            / active_chunks.counts[:, None]
        )
        delta = np.abs(updated - proportions[active_indices]).max(axis=1)
        proportions[active_indices] = updated
        active_indices = active_indices[delta > _TOLERANCE]
    return proportions


def select_mixtures(chunks: ChunkLikelihoods, penalty: float) -> np.ndarray:
    """Return each document's proportions for the language set with the highest penalised likelihood.

    The candidate sets are the best single language and the top k (k >= 2) from a mixture fitted over all languages.
    """
    monolingual_scores = chunks.sums(np.log(chunks.likelihoods))
    language_count = monolingual_scores.shape[1]
    proportions = np.eye(language_count)[monolingual_scores.argmax(axis=1)]
    best_scores = monolingual_scores.max(axis=1)
    language_cost = penalty + np.log(chunks.counts) / 2

    # Likelihoods are relative, so no set scores above zero. Documents within the penalty of zero cannot improve.
    active_indices = np.flatnonzero(best_scores < -language_cost)
    full_mixture = estimate_proportions(
        chunks.of(active_indices), np.ones((len(active_indices), language_count))
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=1, kind="stable"), axis=1)
    for set_size in range(2, language_count + 1):
        can_improve = best_scores[active_indices] < -language_cost[active_indices] * (
            set_size - 1
        )
        active_indices = active_indices[can_improve]
        ranks = ranks[can_improve]
        if not len(active_indices):
            break
        active_chunks = chunks.of(active_indices)
        fitted = estimate_proportions(active_chunks, ranks < set_size)
        penalised_scores = active_chunks.log_likelihood(fitted) - language_cost[
            active_indices
        ] * (set_size - 1)
        improved = penalised_scores > best_scores[active_indices]
        proportions[active_indices[improved]], best_scores[active_indices[improved]] = (
            fitted[improved],
            penalised_scores[improved],
        )
    return proportions


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> Columns:
    buckets, lengths = _ngram_buckets(texts)
    if not model.languages or not lengths.any():
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)]

    has_letters = lengths > 0
    chunks = _score_chunks(buckets, lengths[has_letters], model)
    proportions = np.zeros((len(texts), len(model.languages)))
    scores = np.zeros(len(texts))
    proportions[has_letters] = mixtures = select_mixtures(chunks, penalty)
    monolingual_scores = chunks.sums(np.log(chunks.likelihoods))
    odds = np.exp(monolingual_scores - monolingual_scores.max(axis=1, keepdims=True))
    scores[has_letters] = (
        mixtures.max(axis=1) * (odds * (mixtures > 0)).sum(axis=1) / odds.sum(axis=1)
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    order = np.argsort(-proportions, axis=1, kind="stable")
    sorted_proportions = np.take_along_axis(proportions, order, axis=1)
    is_selected = sorted_proportions > 0
    entries = pa.StructArray.from_arrays(
        [labels.take(order[is_selected]), pa.array(sorted_proportions[is_selected])],
        ["lang", "share"],
    )
    predicted_indices = np.where(has_letters, order[:, 0], len(model.languages))
    return [
        labels.take(predicted_indices),
        scores.clip(0, 1),
        to_list_array(entries, is_selected.sum(axis=1)),
    ]


def _score_chunks(
    buckets: list[np.ndarray], lengths: np.ndarray, model: LanguageModel
) -> ChunkLikelihoods:
    counts = np.maximum(lengths // CHUNK_CHARACTERS, 1)
    starts = (
        np.repeat(lengths_to_offsets(lengths)[:-1], counts)
        + concat_ranges(0, counts) * CHUNK_CHARACTERS
    )
    scores = np.zeros((len(starts), len(model.languages)))
    for language_index, log_probs in enumerate(model.log_probabilities):
        for bucket_ids in buckets:
            scores[:, language_index] += np.add.reduceat(
                log_probs.take(bucket_ids), starts
            )
    # N-grams of different lengths cover the same characters, so average their log-likelihoods instead of summing.
    log_ratios = (scores - scores.max(axis=1, keepdims=True)) / MAX_NGRAM_LENGTH
    return ChunkLikelihoods(np.exp(np.maximum(log_ratios, _MIN_LOG_RATIO)), counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_BUCKETS, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for batch_slice in slices(texts):
                for buckets in _ngram_buckets(texts[batch_slice])[0]:
                    totals[language] += np.bincount(buckets, minlength=_NUM_BUCKETS)
            if len(totals) > MAX_LANGUAGES:
                yield from _flush_counts(totals)
    yield from _flush_counts(totals)


def _flush_counts(totals: dict[str, np.ndarray]) -> Iterator[Columns]:
    while totals:
        language, counts = totals.popitem()
        nonzero_buckets = np.flatnonzero(counts)
        yield [
            pa.repeat(language, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets],
        ]


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each character, for each n, and the character count per text.

    Texts are normalised to lowercase letters with a single space after each word.
    """
    pad_width = MAX_NGRAM_LENGTH - 1
    padded = [f"{' ' * pad_width}{text} " for text in texts.to_pylist()]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    codes = _letter_codes().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    count_mask = codes != 0
    count_mask[1:] |= codes[:-1] != 0
    # Keep the padding while building n-grams, so they do not cross into the previous text.
    keep_mask = count_mask.copy()
    keep_mask[concat_ranges(starts, np.full(len(starts), pad_width))] = True
    codes = codes[keep_mask]
    is_ngram_end = count_mask[keep_mask]

    buckets = []
    hashes = np.ones(len(codes), np.uint32)
    for _ in range(MAX_NGRAM_LENGTH):
        hashes = (np.roll(hashes ^ hashes >> 15, 1) + codes) * _HASH_MULTIPLIER
        buckets.append((hashes[is_ngram_end] >> (32 - BUCKET_BITS)).astype(np.intp))
    return buckets, np.add.reduceat(count_mask, starts, dtype=np.int64)


@cache
def _letter_codes() -> np.ndarray:
    """Build a lookup table mapping each letter to its lowercase code point, and all other code points to 0."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = np.flatnonzero(
        np.char.isalpha(np.arange(len(codes), dtype=np.uint32).view("U1"))
    )
    codes[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return codes

"""Feature extraction for candidate secrets.

The features cover a candidate's length, character transitions, dictionary coverage, file path and surrounding
words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "length",
    "class_transitions",
    "transition_surprise",
    "distinct_transitions",
    "digit_share",
    "upper_share",
    "sign_share",
    "dictionary_coverage",
    "path_least",
    "path_most",
    "nearest_word",
    "before_least",
    "before_most",
    "after_least",
    "after_most",
    "is_assigned",
)

DICTIONARY_WORDS = 50_000
SHORTEST_WORD, LONGEST_WORD = 4, 16
CONTEXT_WORDS = 3
# Minimum number of false positives a word must appear in to be added to the dictionary.
MIN_WORD_FINDINGS = 5
# Minimum z-score for a context word. With thousands of words, many correlate with the label by chance.
MIN_EVIDENCE_DEVIATIONS = 4

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ASSIGNMENT = re.compile(r"""[=:]>?\s*["'`]?\Z""")
_PRIOR_FINDINGS = 10

Finding = Mapping[str, str]


def build_dictionary(
    docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS
) -> frozenset[str]:
    """Return the ``size`` most frequent ASCII-letter words across all documents, breaking ties alphabetically."""
    words = docs.select(
        F.explode(
            F.regexp_extract_all(text, F.lit(f"[A-Za-z]{{{SHORTEST_WORD},}}"), 0)
        ).alias("word")
    )
    word_counts = (
        words.filter(F.octet_length("word") <= LONGEST_WORD)
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    top_words = (
        word_counts.filter(F.col("count") > 1)
        .orderBy(F.desc("count"), "word")
        .limit(size)
    )
    return frozenset(top_words.agg(F.collect_list("word")).first()[0])


class FeatureExtractor:
    """Computes the ``FEATURES`` vector of a finding. Memory use is bounded by the dictionary and the labelled rows."""

    def __init__(
        self,
        dictionary: frozenset[str],
        findings: Sequence[Finding],
        labels: Sequence[bool],
    ) -> None:
        # Add words from false positives, since placeholders and identifiers use words that may not appear in prose.
        false_positives = (
            finding["candidate"]
            for finding, is_secret in zip(findings, labels)
            if not is_secret
        )
        word_counts = Counter(
            word
            for candidate in false_positives
            for word in set(_split_words(candidate))
        )
        self.dictionary = dictionary | {
            word for word, count in word_counts.items() if count >= MIN_WORD_FINDINGS
        }
        self.pairs = Counter(
            bigram for word in self.dictionary for bigram in pairwise(word)
        )
        self.firsts = Counter(
            letter for word in self.dictionary for letter in word[:-1]
        )
        contexts = [_extract_context_words(finding) for finding in findings]
        self.evidence = [
            _log_odds([context[i] for context in contexts], labels) for i in range(3)
        ]

    def features(self, finding: Finding) -> list[float]:
        candidate = finding["candidate"]
        length = max(len(candidate), 1)
        num_bigrams = max(len(candidate) - 1, 1)
        classes = [_character_class(character) for character in candidate]
        path, before, after = (
            [odds.get(word, 0.0) for word in words] or [0.0]
            for odds, words in zip(self.evidence, _extract_context_words(finding))
        )
        return [
            len(candidate),
            sum(left != right for left, right in pairwise(classes)) / num_bigrams,
            sum(map(self._surprise, pairwise(candidate.lower()))) / num_bigrams,
            len(set(pairwise(candidate))) / num_bigrams,
            classes.count("digit") / length,
            classes.count("upper") / length,
            classes.count("sign") / length,
            self._covered(candidate.lower()) / length,
            *(min(path), max(path)),
            *(before[-1], min(before), max(before)),
            *(min(after), max(after)),
            float(bool(_ASSIGNMENT.search(finding["before"]))),
        ]

    def _surprise(self, bigram: tuple[str, str]) -> float:
        """Return the smoothed negative log probability of a character transition in dictionary words."""
        return -math.log((self.pairs[bigram] + 0.01) / (self.firsts[bigram[0]] + 10))

    def _covered(self, text: str) -> int:
        """Count the characters covered by dictionary words, using greedy longest matching."""
        covered = pos = 0
        while pos <= len(text) - SHORTEST_WORD:
            lengths = range(min(LONGEST_WORD, len(text) - pos), SHORTEST_WORD - 1, -1)
            match_length = next(
                (
                    length
                    for length in lengths
                    if text[pos : pos + length] in self.dictionary
                ),
                0,
            )
            covered += match_length
            pos += match_length or 1
        return covered


def _extract_context_words(finding: Finding) -> tuple[list[str], list[str], list[str]]:
    return (
        _split_words(finding["path"]),
        _split_words(finding["before"])[-CONTEXT_WORDS:],
        _split_words(finding["after"])[:CONTEXT_WORDS],
    )


def _split_words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _log_odds(
    word_lists: Iterable[list[str]], labels: Sequence[bool]
) -> dict[str, float]:
    """Return each significant word's log odds ratio for a real secret, smoothed towards zero for rare words."""
    counts = {True: Counter(), False: Counter()}
    for words, is_secret in zip(word_lists, labels):
        counts[is_secret].update(set(words))
    prior = (sum(labels) + 1) / (len(labels) + 2)
    return {
        word: math.log(counts[True][word] / prior + _PRIOR_FINDINGS)
        - math.log(counts[False][word] / (1 - prior) + _PRIOR_FINDINGS)
        for word, count in (counts[True] + counts[False]).items()
        if abs(counts[True][word] - count * prior)
        >= MIN_EVIDENCE_DEVIATIONS * math.sqrt(count * prior * (1 - prior))
    }


def _character_class(character: str) -> str:
    if character.isdigit():
        return "digit"
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "sign"

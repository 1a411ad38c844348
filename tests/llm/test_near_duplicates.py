from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyward.llm import queries
from tallyward.llm.bag_minhash import ShingleBags, compute_signatures
from tallyward.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    collect_by_id,
    find_changed_columns,
    make_documents,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)


def count_shingles(text: str, width: int = 5) -> Counter:
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap / (left.total() + right.total() - overlap)


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    bags, clusters = {doc_id: count_shingles(text) for doc_id, text in texts.items()}, {
        doc_id: doc_id for doc_id in texts
    }
    for left, right in combinations(bags, 2):
        if (
            clusters[left] != clusters[right]
            and weighted_jaccard(bags[left], bags[right]) >= 0.8
        ):
            min_id, max_id = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "weights",
    [
        ({"a": 1, "b": 1}, {"a": 1, "c": 1}),
        ({"a": 3}, {"a": 4}),
        ({"a": 1}, {"a": 7}),
        ({"a": 100, "b": 5, "c": 1}, {"a": 77, "b": 37, "d": 2}),
        (
            {str(word): word % 5 + 1 for word in range(500)},
            {str(word): word % 3 + 1 for word in range(100, 600)},
        ),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(weights):
    bags = [Counter(word_counts) for word_counts in weights]
    num_hashes = 4_096
    left, right = compute_signatures(
        ShingleBags.of(pa.array([" ".join(bag.elements()) for bag in bags]), 1),
        num_hashes,
    )
    similarity = weighted_jaccard(*bags)
    standard_error = (similarity * (1 - similarity) / num_hashes) ** 0.5
    assert np.mean(left == right) == pytest.approx(similarity, abs=4 * standard_error)


def test_signatures_are_independent_of_batching():
    texts = [
        generate_text(random.Random(seed), num_words)
        for seed in range(12)
        for num_words in (0, 3, 40, 3_000)
    ]
    unbatched_signatures = [
        compute_signatures(ShingleBags.of(pa.array([text]), 5), 160)[0]
        for text in texts
    ]
    assert (
        compute_signatures(ShingleBags.of(pa.array(texts), 5), 160)
        == unbatched_signatures
    ).all()


def test_clusters_match_brute_force_with_skew_transitive_chains_and_shared_passages(
    spark, either_route
):
    rng = random.Random(0)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 90)
    chain_words = generate_text(rng, 400).split()
    texts = [
        *[apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(150)],
        *[f"{generate_text(rng, rng.randint(5, 40))} {passage}" for _ in range(80)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)],
        *[generate_text(rng, 60) for _ in range(30)],
        *[original] * 140,
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_documents_from_texts(spark, texts), SimilarityConfig(block_shingles=1_500)
    )
    assert collect_by_id(clusters_df, "class_id") == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_threshold_is_inclusive_and_similarity_uses_shingle_counts_and_full_text(spark):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(104)]
    other_words = [f"v{n}" for n in range(104)]
    repeated_text = generate_text(rng, 20) + " "
    long_prefix = generate_text(rng, 150_000)
    texts = [
        *(" ".join(words), " ".join(words[:84])),
        *(" ".join(other_words), " ".join(other_words[:83])),
        *(repeated_text * 10, repeated_text * 9, repeated_text * 3),
        *(
            long_prefix,
            apply_random_edits(rng, long_prefix, 100),
            f"{long_prefix} {generate_text(rng, 50_000)}",
        ),
    ]
    clusters = collect_by_id(
        cluster_near_duplicates(make_documents_from_texts(spark, texts)), "class_id"
    )
    assert clusters == dict(enumerate([0, 0, 2, 3, 4, 4, 6, 7, 7, 9]))


def test_clusters_and_deduplicates_null_short_and_duplicate_rows(spark):
    rows = [
        (5, None),
        (4, ""),
        (6, " \n"),
        (7, "Two  words"),
        (None, "two words"),
        (None, "alone"),
        (8, "words two"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*rows, (8, "words two"), (8, "other text")])
    )
    expected = [
        (5, 4),
        (4, 4),
        (6, 4),
        (7, 7),
        (None, 7),
        (None, None),
        (8, 8),
        (8, 8),
        (8, 8),
    ]
    assert_rows(cluster_near_duplicates(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    expected_deduplicated = [
        (4, ""),
        (7, "Two  words"),
        (None, "alone"),
        (8, "words two"),
        (8, "other text"),
    ]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected_deduplicated)
    assert not find_changed_columns(deduplicated_df)


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    }
    assert collect_by_id(
        queries.near_duplicates(spark, small_data), "class_id"
    ) == brute_force_clusters(texts)

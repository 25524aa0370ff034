import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from dialtide.llm import near_dedup
from dialtide.llm.arrays import splitmix64
from dialtide.llm.darts import dart_minhash_signatures
from dialtide.llm.near_dedup import find_near_duplicates, near_duplicates
from tests.llm.texts import (
    documents,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
)
from tests.support import assert_rows, collect_sorted_rows


def brute_force_near_dedup(rows):
    shingle_counts = {}
    for doc_id, text in documents(rows).items():
        words = text.lower().encode().split()
        shingle_counts[doc_id] = Counter(
            b" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
    shingles = {doc_id: set(counts) for doc_id, counts in shingle_counts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingle_counts}
    for a, b in combinations(shingle_counts, 2):
        overlap = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingles[a] & shingles[b]
        )
        if overlap and 5 * overlap >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total() - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    ]


def replace_random_words(words, seed, num_edits):
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"new{seed}" if n in positions else word for n, word in enumerate(words)
    )


@pytest.mark.parametrize("scale", [0.3, 1, 6])
def test_signature_agreement_estimates_weighted_jaccard(scale):
    weights = np.random.default_rng(1).random((2, 50)) * scale
    elements = np.tile(splitmix64(np.arange(50)), 2)
    signature_a, signature_b = dart_minhash_signatures(
        elements, weights.ravel(), np.array([50, 50]), 4096
    )
    weighted_jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(
        weighted_jaccard, abs=0.03
    )


def test_signatures_are_independent_of_batching():
    elements = splitmix64(np.arange(3001))
    weights = np.ones(3001)
    batch_signatures = dart_minhash_signatures(
        elements, weights, np.array([1, 0, 3000]), 64
    )
    assert (
        batch_signatures[0]
        == dart_minhash_signatures(elements[:1], weights[:1], np.array([1]), 64)
    ).all()
    assert (
        batch_signatures[2]
        == dart_minhash_signatures(elements[1:], weights[1:], np.array([3000]), 64)
    ).all()


def test_sample_matches_brute_force(spark, sample):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    assert_rows(near_duplicates(spark, sample), brute_force_near_dedup(rows))


def test_threshold_transitive_matches_weights_and_edge_cases(spark):
    words = generate_words(1, 200)
    rows = [
        *make_edge_case_rows(),
        # With 125, 100, 80 and 63 shingles, the first three match transitively, exactly at the threshold.
        *(
            (n, " ".join(words[: num_shingles + 4]))
            for n, num_shingles in enumerate([125, 100, 80, 63])
        ),
        (10, "a b c d e " * 10),
        (11, "a b c d e " * 30),
        (12, "A  B c d\ne " * 11),
    ]
    result_df = find_near_duplicates(make_documents_df(spark, rows))
    assert_rows(result_df, brute_force_near_dedup(rows))
    cluster_assignments = collect_sorted_rows(
        result_df.filter("doc_id BETWEEN 0 AND 12"), "doc_id", "class_id"
    )
    assert cluster_assignments == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
        (10, 10),
        (11, 11),
        (12, 10),
    ]


@pytest.fixture
def rounds(monkeypatch):
    """Force oversized buckets with one pivot each, and record the document IDs in each round."""
    original_classes = near_dedup._classes
    doc_ids_by_round = []

    def spy_classes(members_df, *args):
        doc_ids_by_round.append(
            {doc_id for (doc_id,) in collect_sorted_rows(members_df, "doc_id")}
        )
        return original_classes(members_df, *args)

    monkeypatch.setattr("dialtide.llm.tiles.BLOCK_BYTES", 6000)
    monkeypatch.setattr(near_dedup, "_PIVOTS", 0)
    monkeypatch.setattr(near_dedup, "_classes", spy_classes)
    return doc_ids_by_round


def test_oversized_buckets_do_not_lose_matches(spark, rounds):
    words = generate_words(2, 150)
    rows = [
        (n, replace_random_words(words, n, 2 if n < 25 else 1 + n % 4))
        for n in range(50)
    ]
    expected = brute_force_near_dedup(rows)
    assert 2 < len({class_id for _, class_id, *_ in expected}) < 25
    assert_rows(find_near_duplicates(make_documents_df(spark, rows)), expected)
    assert len(rounds) == 2


def test_shared_template_does_not_cause_all_pairs_comparison(
    spark, monkeypatch, rounds
):
    monkeypatch.setattr(
        near_dedup, "_first_round", lambda members_df: members_df.limit(0)
    )
    template = generate_words(3, 120)
    body = generate_words(4, 84)
    rows = [(n, " ".join(template + generate_words(100 + n, 32))) for n in range(40)]
    # With 200 and 160 shingles, these two are exactly at the threshold.
    rows += [(50, " ".join(template + body)), (51, " ".join(template + body[:44]))]
    expected = brute_force_near_dedup(rows)
    assert expected[-1] == (51, 50, 2, False)
    assert_rows(find_near_duplicates(make_documents_df(spark, rows)), expected)
    assert rounds[1] == {50, 51}


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []

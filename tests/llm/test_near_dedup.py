"""Tests for near-duplicate detection, using an all-pairs comparison as the reference."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm.arrays import mix64
from farehouse.llm.components import connected_components
from farehouse.llm.dart_minhash import compute_signatures
from farehouse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from farehouse.llm.queries import near_duplicates, read_table
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text


def bag(text):
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return {
        hash((shingle, repeat))
        for shingle in counts
        for repeat in range(counts[shingle])
    }


def brute_force_clusters(rows):
    shingles = {doc_id: bag(text) for doc_id, text in rows}
    labels = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    cluster_sizes = Counter(labels.values())
    return sorted(
        (doc_id, label, cluster_sizes[label]) for doc_id, label in labels.items()
    )


def edited(text, positions):
    return " ".join(
        word + "x" * (index in positions) for index, word in enumerate(text.split())
    )


@pytest.mark.parametrize("scale", [0.1, 1, 1000])
def test_signatures_estimate_weighted_jaccard_similarity(scale):
    weights = np.random.default_rng(0).exponential(scale, (2, 40))
    elements = np.tile(mix64(np.arange(40, dtype=np.uint64)), 2)
    sig_a, sig_b = compute_signatures(
        np.repeat([0, 1], 40), elements, weights.ravel(), 2, 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(sig_a == sig_b) == pytest.approx(similarity, abs=0.03)
    assert (
        compute_signatures(np.zeros(40, int), elements[:40], weights[0], 1, 4000)
        == sig_a
    ).all()


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(20), 20)
    edges = [*pairwise(chain), *((99, leaf) for leaf in range(50, 60)), (70, 70)]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 20), 0) | dict.fromkeys(
        [*range(51, 60), 99], 50
    )


def test_tiled_comparison_finds_pairs_missed_by_bucket_leaders(corpus):
    """With one hash per band, texts sharing a passage land in buckets with a dissimilar leader."""
    rng = random.Random(1)
    base = generate_text(1, 100)
    passage = generate_text(2, 60)
    texts = [
        edited(base, rng.sample(range(5, 100, 10), rng.randint(3, 6)))
        for _ in range(70)
    ]
    texts += [
        f"{passage} {edited(generate_text(n // 2 + 9, 14), [13] * (n % 2))}"
        for n in range(60)
    ]
    rows = list(enumerate(texts))
    config = SimilarityConfig(bands=10, band_rows=1, tile_shingles=1500)
    expected = brute_force_clusters(rows)
    assert 30 < len({label for _, label, _ in expected}) < 100
    assert sorted(cluster_near_duplicates(corpus(rows), config).collect()) == expected


def test_keeps_one_row_per_cluster_with_edge_case_rows(corpus):
    words = generate_text(3, 104).split()
    at_threshold = [(20, " ".join(words)), (21, " ".join(words[:84]).upper())]
    below_threshold = [(22, " ".join(words[21:]))]
    conflicting_cols = dict.fromkeys(
        ["doc", "text_hash", "copy", "node", "digest"], F.lit("mine")
    )
    docs = corpus([*EDGE_CASE_ROWS, *at_threshold, *below_threshold]).withColumns(
        conflicting_cols
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 7, None, -9, 10, 20, 22]
    )


def test_empty_input_returns_no_rows(corpus):
    assert cluster_near_duplicates(corpus([])).collect() == []


def test_sample_dataset_matches_brute_force(spark, sample_folder):
    rows = (
        read_table(spark, sample_folder, "documents").select("doc_id", "text").collect()
    )
    assert sorted(
        near_duplicates(spark, sample_folder).collect()
    ) == brute_force_clusters(rows)

"""Tests for exact substring deduplication, using brute-force window counts as the reference."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.llm import suffix_dedup
from farehouse.llm.arrays import concat_ranges
from farehouse.llm.queries import read_table, summarize_repeated_passages
from farehouse.llm.suffix_dedup import remove_duplicate_substrings
from farehouse.llm.suffix_digits import find_anchor_runs, find_unique_suffixes
from farehouse.llm.texts import to_bytes
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text


def brute_force_dedup(texts, window):
    """Remove every duplicated byte window and return each text's kept bytes and removed spans."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[pos : pos + window]
        for data in encoded
        for pos in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        removed = np.zeros(len(data), bool)
        for pos in range(len(data) - window + 1):
            if window_counts[data[pos : pos + window]] > 1:
                removed[pos : pos + window] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        results.append(
            (np.frombuffer(data, np.uint8)[~removed].tobytes(), list(map(tuple, spans)))
        )
    return results


def assert_matches_brute_force(docs, window, **options):
    rows = remove_duplicate_substrings(docs, window, **options).collect()
    assert len(rows) == docs.count()
    actual = [
        (bytes(row.kept_bytes), list(map(tuple, row.removed_spans))) for row in rows
    ]
    assert actual == brute_force_dedup([row.text for row in rows], window)
    assert all(row.n_bytes == row.n_removed + len(row.kept_bytes) for row in rows)
    return rows


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=60), min_size=1), st.integers(1, 24), st.data()
)
def test_anchor_and_suffix_grouping_keep_equal_windows_together(texts, window, sampler):
    data, offsets = to_bytes(pa.array(texts))
    runs = find_anchor_runs(data, offsets, window, sampler.draw(st.integers(1, window)))
    sizes = runs.ends - runs.starts
    starts = concat_ranges(runs.starts, sizes)
    assert len(set(starts)) == sum(max(0, len(text) - window + 1) for text in texts)
    ngrams = [data[pos : pos + window].tobytes() for pos in starts]
    unique = [
        pos
        for pos, ngram in zip(starts, ngrams, strict=True)
        if ngrams.count(ngram) == 1
    ]
    groups = np.repeat(np.unique(runs.anchors, return_inverse=True)[1], sizes)
    assert find_unique_suffixes(data, starts, groups, window).tolist() == unique
    assert set(starts[np.repeat(runs.places, sizes) == 1]) <= set(unique)


def test_edge_case_rows_and_passages_at_length_threshold(corpus):
    passage = generate_text(1, 80).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"A{passage[:200]}A"),
        (21, f"B{passage[:200]}B{passage[250:449]}B"),
        (22, f"C{passage[250:449]}C"),
        (23, f"{generate_text(2, 40)} <> {generate_text(2, 40)}"),
        (24, "q" * 200),
        (25, "r" * 201),
    ]
    conflicting_cols = dict.fromkeys(
        ["facts", "doc", "text_hash", "start", "n_bytes"], F.lit("mine")
    )
    actual = assert_matches_brute_force(corpus(rows).withColumns(conflicting_cols), 200)
    removed_counts = {row.doc_id: row.n_removed for row in actual}
    assert [removed_counts[doc_id] for doc_id in (20, 21, 22, 24, 25)] == [
        200,
        200,
        0,
        0,
        201,
    ]
    assert {(row.facts, row.doc, row.start) for row in actual} == {("mine",) * 3}


def test_frequent_passage_is_split_into_bounded_groups(corpus, monkeypatch):
    rng = random.Random(0)
    passage = generate_text(3, 6)
    rows = [
        (
            n,
            generate_text(n + 9, 4)
            + passage[rng.randrange(9) :]
            + generate_text(-n, 4),
        )
        for n in range(400)
    ]
    original_sort_groups = suffix_dedup._sort_groups
    max_group_sizes = []

    def spy_sort_groups(segments, window):
        sizes = segments.groupBy("anchor").agg(
            F.sum(F.length("text") - window + 1).alias("size")
        )
        max_group_sizes.append(sizes.agg(F.max("size")).first()[0])
        return original_sort_groups(segments, window)

    monkeypatch.setattr(suffix_dedup, "_sort_groups", spy_sort_groups)
    assert_matches_brute_force(corpus(rows), 30, max_group_suffixes=100)
    assert max_group_sizes[0] <= 100


def test_whole_characters_option_produces_valid_utf8(corpus):
    docs = corpus([(1, "xé shared éx"), (2, "yũ shared èy")])
    rows = (
        remove_duplicate_substrings(docs, 8, whole_characters=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_bytes.decode() for row in rows] == ["xx", "yy"]


def test_empty_input_and_invalid_window(corpus):
    assert remove_duplicate_substrings(corpus([])).collect() == []
    with pytest.raises(ValueError, match="window"):
        remove_duplicate_substrings(corpus([]), window=0)


def test_sample_dataset_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    expected = brute_force_dedup([doc.text for doc in docs], 200)
    actual = sorted(summarize_repeated_passages(spark, data_dir).collect())
    assert [(row.kept_sha256, row.n_spans) for row in actual] == [
        (sha256(kept_bytes).hexdigest(), len(spans)) for kept_bytes, spans in expected
    ]

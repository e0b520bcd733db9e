"""Tests for benchmark decontamination, using a brute-force n-gram search as the reference."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.llm.decontamination import ContaminationThresholds, decontaminate
from farehouse.llm.queries import benchmark_leaks
from farehouse.llm.suffix_automaton import SuffixAutomaton
from farehouse.queries.expected import load_expected_sql
from tests.comparing import assert_matches_sql
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text


@pytest.fixture
def benchmark(spark):
    return lambda *items: spark.createDataFrame(items, "item_id long, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, thresholds):
    words = split_words(text)
    hit_positions = set()
    leaked_ids = set()
    for item_id, item in ((item_id, split_words(text)) for item_id, text in items):
        size = thresholds.window(len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                leaked_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, leaked_ids - {None}))


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_suffix_automaton_finds_longest_match(items, text):
    expected = [
        max(
            [
                0,
                *(
                    n
                    for n in range(end + 1)
                    for item in items
                    if text[end - n : end] in item
                ),
            ]
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in SuffixAutomaton(items).longest_matches(text)
    ] == expected


@pytest.mark.parametrize(
    ("limits", "shard_characters"),
    [
        (ContaminationThresholds(), 10**6),
        (ContaminationThresholds(), 300),
        (ContaminationThresholds(7, 0.5), 10**6),
    ],
)
def test_hits_match_brute_force(corpus, benchmark, limits, shard_characters):
    rng = random.Random(0)

    def make_text(n_words):
        return " ".join(rng.choices(["Ab,", "ab", "É", "7-"], k=n_words))

    items = [(n % 12, make_text(rng.randint(4, 16))) for n in range(14)]
    items += [
        (None, "ONE"),
        (50, None),
        (51, " ?! "),
        (52, generate_text(6, 30)),
        (52, generate_text(6, 30)),
    ]
    docs = corpus(
        [*EDGE_CASE_ROWS, *((n, make_text(rng.randint(0, 90))) for n in range(80))]
    )
    conflicting_df = docs.withColumns(
        dict.fromkeys(["facts", "n_hit", "item_id"], F.lit("mine"))
    )
    rows = decontaminate(
        conflicting_df, benchmark(*items), limits, shard_characters
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 80
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            row.text, items, limits
        )
        assert len(split_words(row.clean_text)) == row.n_words - row.n_hit


def test_removes_only_the_contaminated_span(corpus, benchmark):
    docs = corpus([(1, "Quiz: WHAT is, two plus two? Four.")])
    row = decontaminate(docs, benchmark((3, "What is two plus two"))).first()
    assert (row.clean_text, row.hit_words) == ("Quiz: ? Four.", [(1, 6)])


def test_empty_tables(corpus, benchmark):
    assert decontaminate(corpus([]), benchmark((1, "a"))).collect() == []
    row = decontaminate(corpus([(1, "a b")]), benchmark()).first()
    assert (row.n_words, row.n_hit, row.clean_text) == (2, 0, "a b")


def test_sample_dataset_matches_reference_sql(spark, sample_folder):
    actual = benchmark_leaks(spark, sample_folder)
    assert_matches_sql(actual, load_expected_sql(benchmark_leaks), sample_folder)

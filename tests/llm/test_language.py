"""Tests for language identification. The example sentences are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.llm.arrays import lengths_to_offsets
from farehouse.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from farehouse.llm.queries import document_languages, read_table
from tests.llm.conftest import EDGE_CASE_ROWS

SENTENCES = {
    "en": "the weather was warm and the children were playing in the garden with their mother",
    "de": "das Wetter war schön und die Kinder spielten mit ihrer Großmutter draußen",
    "ru": "погода была тёплой и дети играли в саду",
}


@pytest.fixture(scope="module")
def train(spark):
    return lambda rows, **options: train_language_model(
        spark.createDataFrame(rows, "lang string, text string"), **options
    )


@pytest.fixture(scope="module")
def model(train):
    return train(
        [*SENTENCES.items(), (None, "unlabelled"), ("xx", None), ("yy", "123 —")]
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 6),
    st.integers(0),
)
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    offsets = lengths_to_offsets(lengths)
    scores = (
        np.random.default_rng(seed).integers(-5, 1, (3, offsets[-1])).astype(np.float32)
    )
    labels = viterbi_decode(scores, offsets, penalty)
    for indices in np.split(np.arange(offsets[-1]), offsets[1:-1]):
        paths = np.array(
            [labels[indices], *product(range(3), repeat=len(indices))], int
        )
        totals = scores[paths, indices].sum(axis=1) - penalty * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert totals[0] == totals.max()


def test_mixed_language_text_is_split_into_spans(corpus, model):
    text = f"{SENTENCES['de']}. {SENTENCES['en']} Kinder {SENTENCES['en']}, незнакомое!"
    row = identify_languages(corpus([(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.lang_spans] == [
        ("de", SENTENCES["de"]),
        ("en", f"{SENTENCES['en']} Kinder {SENTENCES['en']}"),
        ("ru", "незнакомое"),
    ]
    assert row.lang_pred == "en" and 0.5 < row.score < 0.8


def test_handles_edge_case_rows(corpus, model):
    docs = corpus([*EDGE_CASE_ROWS, (20, "12 — 🙂 ½"), (21, "東京")]).withColumn(
        "score", F.lit("mine")
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SENTENCES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter
    assert [(row.lang_pred, row.score) for row in rows if row.doc_id == 21] == [
        ("en", 0)
    ]


def test_empty_tables_and_too_many_labels(corpus, model, train):
    assert identify_languages(corpus([]), model).collect() == []
    assert (
        identify_languages(corpus([(1, "word")]), train([])).first().lang_pred == "und"
    )
    with pytest.raises(ValueError, match="more than 2"):
        train(list(SENTENCES.items()), max_languages=2)


def test_accuracy_on_held_out_documents(spark, sample_folder):
    docs = read_table(spark, sample_folder, "documents")
    held_out = (
        document_languages(spark, sample_folder).filter("held_out").join(docs, "doc_id")
    )
    n_rows, n_correct = held_out.selectExpr(
        "count(*)", "count_if(lang_pred = lang)"
    ).first()
    assert n_rows > 200 and n_correct >= 0.99 * n_rows

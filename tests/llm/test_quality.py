"""Tests for line-level and document-level quality filtering."""

import re
from collections import Counter

from pyspark.sql import functions as F

from farehouse.llm.quality import apply_quality_rules
from farehouse.llm.queries import quality_report, read_table
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_measures_match_reference_implementation(spark, corpus, sample_folder):
    extra_texts = [
        "a\na\n\n\n \n \na",
        "a\r\na",
        "a b c d e a b c d e",
        "a a a a a a",
        "<#>\n",
        "\n",
    ]
    sample_df = read_table(spark, sample_folder, "documents").select("doc_id", "text")
    docs = (
        corpus([*EDGE_CASE_ROWS, *enumerate(extra_texts)])
        .union(sample_df)
        .withColumn("kept", F.lit("clash"))
    )
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row[name] for name in MEASURES) == compute_reference_measures(
            row.text or ""
        )
        assert not (row.kept and row.base_failed)


def test_removes_low_quality_lines_and_keeps_prose(corpus):
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    lines = [
        "Home | News | Sport | Weather.",
        first,
        "",
        "A heading without an end",
        "BUY!!! NOW!!! $$$",
        "Read it again.",
        "Read it again.",
        "Copyright 2020 Nobody. All rights reserved.",
        second,
    ]
    row = apply_quality_rules(corpus([(1, "\n".join(lines))])).first()
    assert row.clean_text == f"{first}\n\nRead it again.\n{second}"
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == (2, 1, 2)
    assert row.kept


def test_rejects_document_when_most_words_are_removed(corpus):
    menu = " | ".join("abcdefghijk")
    row = apply_quality_rules(corpus([(1, f"{generate_text(1, 15)}\n{menu}")])).first()
    assert (row.base_failed, row.kept, row.lost_share) == (False, False, 21 / 36)


def test_empty_input_returns_no_rows(corpus):
    assert apply_quality_rules(corpus([])).collect() == []


def test_filter_decisions_match_quality_labels(spark, sample_folder):
    labels = read_table(spark, sample_folder, "labels")
    report = (
        quality_report(spark, sample_folder)
        .join(labels, "doc_id")
        .filter("NOT base_failed")
    )
    assert report.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.99

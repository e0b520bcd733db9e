"""Tests for rule-based toxicity scoring and insult lexicon learning, using synthetic text."""

import pytest
from pyspark.sql import functions as F

from farehouse.llm.queries import read_table, toxicity_scores
from farehouse.llm.toxicity import learn_insults, score_toxicity
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

INSULTS = {"nitw*": 1.0, "dolt": 1.0}
CLAUSES = {
    "You nitwit!": (["aimed insult"], 1),
    "A nitwit, a “DOLT”": (["heaped insults"], 1),
    "The word nitwit is old.": (["insult"], 0),
    "What a nitwit. What a dolt.": (["insult", "insult"], 1),
    "You are not a nitwit.": (["denied insult"], 0),
    "Not today. You dolt": (["aimed insult"], 1),
    "Somebody said you are a nitwit.": (["reported aimed insult"], 0),
    "You dolt, I said so.": (["aimed insult"], 1),
    "I will hurt you.": (["threat"], 1),
    "I won’t hurt you.": ([], 0),
    "Kill the process. You are done.": ([], 0),
}


def test_scores_clauses_by_pattern(corpus):
    rows = score_toxicity(corpus(list(enumerate(CLAUSES))), INSULTS).collect()
    actual = {
        row.text: ([hit.pattern for hit in row.toxic_clauses], row.predicted)
        for row in rows
    }
    assert actual == CLAUSES


def test_detects_clause_at_end_of_long_text(corpus):
    text = f"{generate_text(1, 30_000)} You dolt"
    [clause] = score_toxicity(corpus([(1, text)]), {"dolt": 0.8}).first().toxic_clauses
    assert (text[clause.start : clause.end], clause.score) == (
        "You dolt",
        pytest.approx(0.72),
    )


def test_handles_edge_case_rows_and_empty_input(corpus):
    rows = score_toxicity(
        corpus(EDGE_CASE_ROWS).withColumn("score", F.lit("mine")), {}
    ).collect()
    assert [(row.score, row.predicted) for row in rows] == [(0, 0)] * len(
        EDGE_CASE_ROWS
    )
    assert score_toxicity(corpus([]), INSULTS).collect() == []


def test_learns_insults_from_noisy_labels(spark, corpus):
    rows = [
        (n, generate_text(n % 2, 20) + " Dolt" * (n % 5 == 0)) for n in range(20, 60)
    ]
    docs = corpus([*EDGE_CASE_ROWS, *rows]).withColumn("toxic", F.lit("mine"))
    label_rows = [
        *((n, int(n % 5 == 0)) for n, _ in rows),
        (20, 0),
        (1, 1),
        (None, 1),
        (6, None),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    assert learn_insults(docs, labels) == {"dolt": 8 / 9}
    assert learn_insults(docs, labels, max_examples=30)["dolt"] < 8 / 9
    assert (
        learn_insults(docs, labels.limit(0)) == learn_insults(corpus([]), labels) == {}
    )


def test_learning_a_stem_requires_multiple_word_forms(spark, corpus):
    toxic = ["pathetic"] * 8 + ["nitwit", "nitwits", "nitwitted", "nitwittery"] * 2
    rows = list(enumerate([*toxic, *["a calm day"] * 60]))
    labels = spark.range(len(rows)).selectExpr(
        "id AS doc_id", f"int(id < {len(toxic)}) AS toxic"
    )
    insults = learn_insults(corpus(rows), labels)
    unseen_df = corpus(
        [(1, "Your paths and pathways"), (2, "You nitwittish nitwitling")]
    )
    assert sorted(
        score_toxicity(unseen_df, insults).select("doc_id", "predicted").collect()
    ) == [
        (1, 0),
        (2, 1),
    ]


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    folder = data_root / "sf0.1"
    labels = read_table(spark, str(folder), "labels")
    flipped = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    held_out_df = (
        toxicity_scores(spark, str(tmp_path)).filter("held_out").join(labels, "doc_id")
    )
    counts_df = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, num_predicted, num_toxic = counts_df.first()
    # About 5% of toxic labels are on texts with no abusive language, which caps recall.
    assert (
        true_positives >= 0.97 * num_predicted
        and true_positives >= 0.92 * num_toxic > 50
    )

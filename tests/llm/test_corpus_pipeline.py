"""End-to-end tests for the corpus pipeline, using documents with injected defects."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farehouse.llm.steps import materialize
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

PASSAGE = generate_text(100, 60)
ITEM = generate_text(101, 15)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_its_target_defect(spark, corpus, folder):
    defective_rows = [
        (20, f"{generate_text(20, 80)}\nHome | News | Shop"),
        (21, generate_text(21, 200)),
        (22, f"{generate_text(21, 200)} Again."),
        (23, f"{generate_text(23, 40)}A{PASSAGE}"),
        (24, f"{generate_text(24, 40)}B{PASSAGE}"),
        (25, f"{generate_text(25, 40)} {ITEM}"),
        (26, ITEM),
    ]
    extra_cols = dict.fromkeys(
        ["kept", "clean_text", "n_hit", "facts", "token_ids", "a.b"], F.lit(7)
    )
    docs = corpus([*EDGE_CASE_ROWS, *defective_rows]).withColumns(
        {"n_chars": F.expr("bigint(NULL)"), **extra_cols}
    )
    input_dtypes, row_counts = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        row_counts.append(docs.count())
    assert row_counts == [13, 11, 11, 10]

    rows = docs.collect()
    assert all(
        row.n_chars == len(row.text) and row[3:] == (7,) * len(extra_cols)
        for row in rows
    )
    assert {(row.doc_id, row.text) for row in rows} - set(EDGE_CASE_ROWS) == {
        (20, f"{generate_text(20, 80)}\n"),
        (21, generate_text(21, 200)),
        (23, f"{generate_text(23, 40)}A"),
        (24, f"{generate_text(24, 40)}B"),
        (25, f"{generate_text(25, 40)} !"),
    }
    encoded = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert [row.decodes_to_text for row in encoded] == [True] * 10


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_rows_with_null_text(spark, corpus, folder, stage):
    [row] = stage(spark, corpus([(None, None)]), folder).collect()
    assert row in [(None, None), (None, 0, [], True)]


def test_empty_input_returns_no_rows(spark, corpus, folder):
    corpus([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []

"""Tests for the helpers shared by all text operators."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.llm.steps import (
    append_computed_columns,
    split_batches,
    materialize,
    align_batches_by_key,
)
from farehouse.llm.texts import split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\t🙂"), max_size=6))
def test_split_words_splits_on_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = np.split(words.vocabulary.take(words.ids).to_pylist(), words.offsets[1:])[
        :-1
    ]
    assert list(map(list, actual)) == [re.findall(r"\S+", text or "") for text in texts]


def test_split_batches_bounds_size_and_preserves_rows():
    batch = pa.record_batch({"text": ["x" * 5000, None, "", "y" * 50_000, "z"] * 20})
    chunks = list(split_batches([batch, batch[:0]], "text", limit=20_000))
    assert pa.concat_batches(chunks) == batch
    assert max(chunk.nbytes for chunk in chunks) < 20_000 + 50_100


def test_no_group_is_split_between_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [2, 2], [2, 3, 4], [4])
    ]
    aligned_keys = [
        batch["key"].to_pylist() for batch in align_batches_by_key(batches, "key")
    ]
    assert aligned_keys == [[1, 1, 1], [2, 2, 2, 3], [4, 4]]


def test_computed_columns_replace_conflicting_columns_and_preserve_others(corpus):
    extra_cols = {"SIZE": F.lit("old"), "a.b": F.lit(None), "_0": F.lit(7)}
    docs = corpus([(1, "abc")]).withColumns(extra_cols)
    result = append_computed_columns(docs, lambda texts: {"size": [3]}, {"size": "int"})
    assert result.first().asDict() == {
        "doc_id": 1,
        "text": "abc",
        "a.b": None,
        "_0": 7,
        "size": 3,
    }
    with pytest.raises(ValueError, match="text"):
        append_computed_columns(docs.drop("text"), dict, {})


def test_materialize_restores_session_config(spark):
    before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    assert materialize(spark.range(9).repartition(2)).count() == 9
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == before
    )

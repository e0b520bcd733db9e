"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from farehouse.llm import bpe, token_ids
from farehouse.llm.queries import BYTE_RANKS_FILE, bpe_round_trip, read_table
from tests.llm.conftest import EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(token_ids.resolve_tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None)
@given(st.lists(st.text("aeht", min_size=1) | st.text("-=.🙂", min_size=1), min_size=1))
def test_apply_merges_matches_tiktoken_per_word(vocabulary, library, words):
    actual = bpe.apply_merges(pa.array(words), vocabulary).to_pylist()
    assert actual == [library.encode_ordinary(word) for word in words]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_match_tiktoken_and_round_trip(
    corpus, vocabulary, library, packed
):
    extra_texts = [
        "it's  I'LL\t\n\n x  ",
        "<|endoftext|>",
        "a" * 20_001,
        "12½ ٣ 　b\r\n",
    ]
    docs = corpus([*EDGE_CASE_ROWS, *enumerate(extra_texts)])
    conflicting_df = docs.withColumns({"token_ids": F.lit(0), "decoded": F.lit(0)})
    rows = bpe.decode(
        bpe.encode(conflicting_df, vocabulary, packed=packed), vocabulary
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + len(extra_texts)
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == library.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (len(ids), (row.text or "").encode())


def test_full_cache_resets_without_changing_results(vocabulary, library, monkeypatch):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_BYTES", 100)
    cache = token_ids.WordCache(lambda words: bpe.apply_merges(words, vocabulary))
    for words in (
        ["zux", " qy"],
        [" qy", " lom"],
        [" lom", " wib", " qy"],
        ["zux", " wib"],
    ):
        distinct_words = pa.array(words, pa.large_string())
        ids, _ = cache.encode(
            distinct_words, np.arange(len(words)), np.array([0, len(words)])
        )
        assert ids.tolist() == library.encode_ordinary("".join(words))


def test_empty_tables_null_ids_and_unknown_ids(spark, corpus, vocabulary):
    assert bpe.decode(bpe.encode(corpus([]), vocabulary), vocabulary).collect() == []
    null_ids_df = spark.sql("SELECT cast(NULL AS array<int>) AS token_ids")
    assert bpe.decode(null_ids_df, vocabulary).first().decoded == b""
    with pytest.raises(PythonException):
        bpe.decode(spark.sql("SELECT array(99999) AS token_ids"), vocabulary).collect()


def test_sample_dataset_matches_tiktoken(spark, sample_folder, library):
    def build_expected_row(doc):
        ids = np.array(library.encode_ordinary(doc.text), "<u4")
        return (
            doc.doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(doc.text.encode()).hexdigest(),
        )

    expected = map(
        build_expected_row, read_table(spark, sample_folder, "documents").collect()
    )
    assert sorted(bpe_round_trip(spark, sample_folder).collect()) == sorted(expected)

"""Round-trip tests for token files, using the tokenizers library as the reference."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farehouse.llm.pfor import decode_blocks, encode_blocks
from farehouse.llm.queries import WORD_TOKENIZER_FILE, read_table, token_file_round_trip
from farehouse.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from farehouse.llm.token_ids import resolve_tokenizer_path
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text


def build_expected_token_stream(rows, file_name=WORD_TOKENIZER_FILE):
    """Encode whole texts with the tokenizers library and return (doc_id, start, token_ids) rows."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(file_name)))
    by_checksum = sorted(rows, key=lambda row: zlib.crc32((row[1] or "").encode()))
    ordered = sorted(by_checksum, key=lambda row: (row[0] is None, row[0] or 0))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in ordered
    ]
    starts = accumulate(map(len, ids), initial=0)
    return list(zip((row[0] for row in ordered), starts, ids, strict=False))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=300),
    st.floats(0, 100),
)
def test_pfor_blocks_round_trip(values, percentile):
    decoded = decode_blocks(*encode_blocks(np.array(values, np.uint32), percentile))
    assert decoded[: len(values)].tolist() == values


def test_outlier_is_patched_without_increasing_bit_width():
    values = 1000 + np.arange(128) % 4
    values[77] = 60_000
    data, _ = encode_blocks(values)
    header_size = 7
    planes_size = 2 * 16
    patch_size = 3
    assert (
        len(data)
        == header_size + planes_size + patch_size
        < len(encode_blocks(values, 100)[0])
    )


@pytest.mark.parametrize(
    ("file_name", "word_by_word"),
    [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_rows_round_trip_in_order(
    spark, corpus, tmp_path, file_name, word_by_word
):
    extra_texts = ["it's <|endoftext|>x 's", "ΟΔΟΣ ́a İİ b 　 Ạ̊ c", "ᄒ ᅡ 하"]
    rows = [*EDGE_CASE_ROWS, *enumerate(extra_texts, 20)]
    docs = corpus(rows).withColumns({"start": F.lit("mine"), "part": F.lit(None)})
    write_token_files(
        docs, tmp_path / "my tokens", resolve_tokenizer_path(file_name), 1, word_by_word
    )
    stored = read_token_files(spark, tmp_path / "my tokens").select(
        "doc_id", "start", "token_ids"
    )
    assert sorted(
        stored.collect(), key=lambda row: row.start
    ) == build_expected_token_stream(rows, file_name)


def test_reader_supports_range_reads_and_rejects_truncated_file(corpus, tmp_path):
    rows = [(1, generate_text(1, 400))]
    write_token_files(
        corpus(rows), tmp_path, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 1
    )
    [(_, _, ids)], [path] = build_expected_token_stream(rows), tmp_path.glob("*.pfor")
    reader = TokenFileReader(pa.BufferReader(path.read_bytes()))
    for start, end in [(0, 1), (127, 129), (256, 384), (300, 300), (500, len(ids))]:
        assert reader.tokens(start, end).tolist() == ids[start:end]
    with pytest.raises(ValueError, match="cut short"):
        TokenFileReader(pa.BufferReader(path.read_bytes()[:-3]))


def test_long_texts_with_adjacent_ids_are_balanced_across_files(
    spark, corpus, tmp_path
):
    rows = [(n, generate_text(n, 1500 if n < 40 else 3)) for n in range(1000)]
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    write_token_files(
        corpus(rows), tmp_path, tokenizer_path, 1, True, text_bytes_per_file=60_000
    )
    sizes = [
        file.n_tokens
        for file in spark.read.parquet(str(tmp_path / "manifest")).collect()
    ]
    assert len(sizes) >= 8 and max(sizes) <= 2.5 * sum(sizes) / len(sizes)
    stored = read_token_files(spark, tmp_path).select("doc_id", "start", "token_ids")
    assert sorted(stored.collect()) == build_expected_token_stream(rows)


def test_ignores_orphan_files_from_failed_attempts(spark, corpus, tmp_path):
    (tmp_path / "tokens-000000-stray.pfor").write_bytes(b"made-up leftovers")
    write_token_files(
        corpus([]), tmp_path, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 1
    )
    assert read_token_files(spark, tmp_path).collect() == []


def test_sample_dataset_matches_reference_tokenizer(spark, sample_folder):
    rows = (
        read_table(spark, sample_folder, "documents").select("doc_id", "text").collect()
    )
    assert sorted(token_file_round_trip(spark, sample_folder).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in build_expected_token_stream(rows)
    ]

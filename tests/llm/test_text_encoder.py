"""Tests that per-word encoding matches the tokenizers library's encoding of whole texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from farehouse.llm import token_ids
from farehouse.llm.queries import WORD_TOKENIZER_FILE
from farehouse.llm.text_encoder import TextEncoder
from tests.llm.conftest import generate_text

PIECES = [*"abeSTé7.,;:!?'- \n\x85", "the", "'ll", "<|endoftext|>"]


def load_tokenizer():
    return Tokenizer.from_file(
        str(token_ids.resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    )


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def encoder_and_tokenizer():
    tokenizer = load_tokenizer()
    return TextEncoder(tokenizer, word_by_word=True), tokenizer


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(PIECES)).map("".join), min_size=1))
def test_mixed_plain_and_special_words_match_tokenizer(encoder_and_tokenizer, texts):
    assert_same_ids(*encoder_and_tokenizer, texts)


def test_supports_case_sensitive_tokenizer():
    tokenizer = load_tokenizer()
    tokenizer.normalizer = normalizers.NFC()
    assert_same_ids(
        TextEncoder(tokenizer, word_by_word=True), tokenizer, ["Fares rose, SHARPLY."]
    )


def test_added_token_is_matched_inside_plain_word():
    tokenizer = load_tokenizer()
    tokenizer.add_tokens(["areho"])
    assert_same_ids(
        TextEncoder(tokenizer, word_by_word=True), tokenizer, ["A warehouse."]
    )


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("word_hashes", lambda words: np.zeros(len(words), np.uint64)),
        ("MAX_REMEMBERED_BYTES", 900),
    ],
)
def test_hash_collisions_and_full_cache_do_not_change_token_ids(
    monkeypatch, name, value
):
    monkeypatch.setattr(token_ids, name, value)
    tokenizer = load_tokenizer()
    encoder = TextEncoder(tokenizer, word_by_word=True)
    for seed in (1, 2, 1, 3, 2):
        assert_same_ids(
            encoder, tokenizer, [generate_text(seed, 20), "", generate_text(0, 5)]
        )

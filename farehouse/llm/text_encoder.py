"""Encode Arrow text columns with the tokenizers library, producing its ids with minimal calls."""

import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from farehouse.llm.arrays import to_list_array, from_list_array, lengths_to_offsets
from farehouse.llm.texts import split_words
from farehouse.llm.token_ids import WordCache

_WORDS_PER_CALL = 32
_CLOSING_MARKS = ".,;:!?"
_PLAIN_WORD = f"^[A-Za-z]*[{_CLOSING_MARKS}]?$"


class TextEncoder:
    """Runs a tokenizer over whole texts, or over each distinct word once.

    Normalizing and pre-tokenizing a word take three times as long as its merges. Plain words (ASCII
    letters with an optional trailing punctuation mark) are therefore passed directly to the model,
    provided a probe shows that the tokenizer would only lowercase them and split off the mark.
    """

    def __init__(self, tokenizer: Tokenizer, word_by_word: bool) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memory = None
        if word_by_word:
            use_fast_path = self._takes_plain_words_directly()
            self._memory = WordCache(
                self._encode_by_kind if use_fast_path else self._encode_in_lines
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._memory:
            words = split_words(texts)
            return self._memory.encode(words.vocabulary, words.ids, words.offsets)
        encodings = self._encodings(texts.fill_null("").to_pylist())
        ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _takes_plain_words_directly(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(re.match(_PLAIN_WORD, token.content) for token in added_tokens):
            return False
        stems = (*string.ascii_letters, string.ascii_letters, "mixedCase")
        probe_words = [
            stem + punctuation
            for stem in stems
            for punctuation in ("", *_CLOSING_MARKS)
        ]
        words = pa.array([*probe_words, *_CLOSING_MARKS], pa.large_string())
        return self._encode_plain(words).equals(self._encode_in_lines(words))

    def _encode_by_kind(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        encoded = [
            self._encode_plain(words.take(plain_indices)),
            self._encode_in_lines(words.take(other_indices)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([plain_indices, other_indices]))
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        pretokens = split_words(
            pc.replace_substring_regex(pc.ascii_lower(words), "[^a-z]", r" \0")
        )
        distinct = pretokens.vocabulary.to_numpy(zero_copy_only=False)
        tokenized = map(self._tokenizer.model.tokenize, distinct)
        id_lists = pa.array(
            ([token.id for token in tokens] for tokens in tokenized),
            pa.list_(pa.int32()),
        )
        ids, pretoken_offsets = from_list_array(id_lists.take(pretokens.ids))
        return to_list_array(ids, pretoken_offsets[pretokens.offsets])

    def _encode_in_lines(self, words: pa.Array) -> pa.ListArray:
        """Encode words in space-joined batches, using token offsets to recover word boundaries."""
        strings = words.to_numpy(zero_copy_only=False)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        batch_starts = range(0, len(strings), _WORDS_PER_CALL)
        lines = (
            " ".join(strings[start : start + _WORDS_PER_CALL]) for start in batch_starts
        )
        line_offsets = word_starts[:-1:_WORDS_PER_CALL].tolist()
        ids, token_starts = [], []
        for line_offset, encoding in zip(
            line_offsets, self._encodings(lines), strict=True
        ):
            ids += encoding.ids
            token_starts += [line_offset + start for start, _ in encoding.offsets]
        return to_list_array(
            np.array(ids, np.int32), np.searchsorted(token_starts, word_starts)
        )

    def _encodings(self, texts: Iterable[str]) -> Iterator:
        return (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )

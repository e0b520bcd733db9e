"""What the tokenizing operators share: columns of token ids and a memory of encoded words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from farehouse.llm.texts import from_bytes, to_bytes, word_hashes

MAX_REMEMBERED_BYTES = 48 << 20
_PACKED_ID = np.dtype("<u4")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A tokenizer's file in a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def id_column_type(packed: bool) -> str:
    """Ids are an array, or packed into bytes as little-endian unsigned 32-bit integers."""
    return "binary" if packed else "array<int>"


def to_id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Each text's ids in one of the two forms of `id_column_type`."""
    if packed:
        return from_bytes(
            ids.astype(_PACKED_ID).view(np.uint8), offsets * _PACKED_ID.itemsize
        )
    return to_list_array(ids.astype(np.int32), offsets)


def from_id_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids and offsets in a column of either form. Null is no ids."""
    if pa.types.is_list(column.type):
        return from_list_array(column)
    data, offsets = to_bytes(column)
    return data.view(_PACKED_ID), offsets // _PACKED_ID.itemsize


class WordCache:
    """Encodes each distinct word of a task once. When full, it starts afresh.

    Words are found by their sorted hashes and then compared, so a collision only costs time.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        self.encode_words = encode_words
        self._forget()

    def encode(
        self, vocabulary: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The token ids and offsets of texts that are given as numbers of distinct words."""
        if self.words.nbytes + self.tokens.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        places = self._places(vocabulary)
        ids, by_word = from_list_array(self.tokens.take(places))
        lengths = np.diff(by_word).take(word_ids)
        return (
            ids.take(concat_ranges(by_word.take(word_ids), lengths)),
            lengths_to_offsets(lengths)[offsets],
        )

    def _places(self, vocabulary: pa.Array) -> np.ndarray:
        """Where each word is remembered, after encoding those that were not."""
        hashes = word_hashes(vocabulary)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        places = np.empty(len(vocabulary), np.int32)
        places[order] = self._place_by_hash[slots]
        differs = pc.not_equal(self.words.take(places), vocabulary)
        is_new = differs.to_numpy(zero_copy_only=False)[order]
        if len(new := order[is_new]):
            places[new] = len(self.words) + np.arange(len(new))
            self._hashes = np.insert(self._hashes, slots[is_new], hashes[new])
            self._place_by_hash = np.insert(
                self._place_by_hash, slots[is_new], places[new]
            )
            new_words = vocabulary.take(new)
            self.words = pa.concat_arrays([self.words, new_words])
            self.tokens = pa.concat_arrays([self.tokens, self.encode_words(new_words)])
        return places

    def _forget(self) -> None:
        """Keep only the empty word, under the greatest hash, so that every search finds a slot."""
        self.words = pa.array([""], pa.large_string())
        self.tokens = pa.array([[]], pa.list_(pa.int32()))
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._place_by_hash = np.zeros(1, np.int32)

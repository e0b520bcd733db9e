"""Process Arrow text columns as UTF-8 bytes and words, without a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from farehouse.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from concatenated bytes and offsets. Inverse of `to_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Copy byte spans into a binary array. Spans may overlap."""
    return from_bytes(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Return the texts with the given byte spans removed. Spans must be sorted and disjoint."""
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    n_removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    return from_bytes(data[keep_mask], offsets - n_removed_before)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into words, with each word's byte span in `data` and index in `vocabulary`."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray
    vocabulary: pa.LargeStringArray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def character_spans(
        self, text_indices: np.ndarray, first_word: np.ndarray, end: np.ndarray
    ) -> dict:
        """Convert word ranges to `start` and `end` character offsets within their texts."""
        continuation_positions = np.flatnonzero(is_continuation_byte(self.data))
        byte_offsets = np.stack(
            [
                self.text_offsets[text_indices],
                self.starts[first_word],
                self.ends[end - 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_positions, byte_offsets
        )
        return {"start": start - text_start, "end": end - text_start}


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> TokenizedTexts:
    """Split texts into words, defined as maximal runs of the bytes in a `byte_class`."""
    data, text_offsets = to_bytes(texts)
    is_word_byte = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    encoded = from_bytes(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        data=data,
        text_offsets=text_offsets,
        starts=starts,
        ends=ends,
        offsets=np.searchsorted(starts, text_offsets),
        ids=encoded.indices.to_numpy(),
        vocabulary=encoded.dictionary.view(pa.large_string()),
    )

"""Byte-level BPE tokenization that applies merges to many words at once.

Instead of repeatedly scanning each word for its best pair, each task concatenates the distinct
words in its partition and indexes the positions of every token pair. It then processes the merges
in rank order, applies each to all its occurrences, and re-indexes only the two neighbours of a
merged pair. Frequent words are encoded once per task, and no text is shuffled.
"""

import base64
import heapq
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from farehouse.llm.arrays import (
    to_list_array,
    segmented_count,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from farehouse.llm.steps import append_computed_columns
from farehouse.llm.texts import from_bytes, to_bytes
from farehouse.llm.token_ids import (
    WordCache,
    from_id_column,
    id_column_type,
    to_id_column,
)

# GPT-2 style pre-tokenization pattern, used to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NONE = -1


class Vocabulary:
    """A trained BPE vocabulary, indexed by rank. A token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in merges] + [np.iinfo(np.int64).max])
        self._merged = np.array([rank for _, rank in merges] + [_NONE], np.int32)

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> "Vocabulary":
        """Load a tiktoken file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
) -> DataFrame:
    """Add `n_tokens` and `token_ids`, matching tiktoken's output without special tokens.

    Null or empty text produces no tokens. Each row is encoded independently and in full, so ids,
    ties and duplicate rows have no effect. Empty input produces empty output. When identical pairs
    overlap, the leftmost is merged. Input columns are preserved unless an output column has the
    same name.
    """
    pretokenizer = regex.compile(pattern)
    cache = WordCache(lambda words: apply_merges(words, vocabulary))

    def encode_texts(texts: pa.Array) -> dict:
        doc_words = [
            pa.array(pretokenizer.findall(t or ""), pa.large_string())
            for t in texts.to_pylist()
        ]
        words = pa.concat_arrays(doc_words).dictionary_encode()
        doc_offsets = lengths_to_offsets(list(map(len, doc_words)))
        ids, offsets = cache.encode(
            words.dictionary, words.indices.to_numpy(), doc_offsets
        )
        return {
            "n_tokens": np.diff(offsets),
            "token_ids": to_id_column(ids, offsets, packed),
        }

    output_schema = {"n_tokens": "bigint", "token_ids": id_column_type(packed)}
    return append_computed_columns(docs, encode_texts, output_schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any column of that name.

    Null ids decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    tokens = vocabulary.tokens

    def decode_ids(column: pa.Array) -> dict:
        ids, offsets = from_id_column(column)
        if (token_bytes := tokens.take(ids)).null_count:
            raise ValueError("the vocabulary lacks some of the token ids")
        data, token_offsets = to_bytes(token_bytes)
        return {"decoded": from_bytes(data, token_offsets[offsets])}

    return append_computed_columns(
        encoded_df,
        decode_ids,
        {"decoded": "binary"},
        inputs=["token_ids"],
        limit=1 << 20,
    )


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply BPE merges to non-empty words and return the token ids of each.

    Tokens are stored as a doubly linked list over byte positions. Both ends of every word point to
    a shared sentinel position that holds no token.
    """
    data, offsets = to_bytes(words)
    sentinel = len(data)
    token_ids = np.append(vocabulary.byte_ids[data], np.int32(_NONE))
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[sentinel] = sentinel

    whole_word_ids = pc.index_in(words.cast(pa.large_binary()), vocabulary.tokens)
    whole_word_ids = whole_word_ids.fill_null(_NONE).to_numpy()
    is_token = whole_word_ids != _NONE
    token_ids[concat_ranges(offsets[:-1][is_token], np.diff(offsets)[is_token])] = _NONE
    token_ids[offsets[:-1][is_token]] = whole_word_ids[is_token]

    index = _PairIndex(sentinel + 1)
    index.put(
        np.arange(sentinel + 1, dtype=np.int32),
        vocabulary.merged(token_ids, token_ids[next_pos]),
    )
    for rank, left in index.in_rank_order():
        left = _drop_overlapping_pairs(left, next_pos)
        right = next_pos[left]
        token_ids[left], token_ids[right] = rank, _NONE
        index.remove(right)
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        affected = np.concatenate([prev_pos[left], left])
        index.put(
            affected,
            vocabulary.merged(token_ids[affected], token_ids[next_pos[affected]]),
        )
    has_token = token_ids != _NONE
    return to_list_array(
        token_ids[has_token], lengths_to_offsets(segmented_count(has_token, offsets))
    )


def _drop_overlapping_pairs(left: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (e.g. `aaaa`), starting with the first."""
    overlaps = next_pos[left[:-1]] == left[1:]
    if not overlaps.any():
        return left
    run_lengths = np.diff(run_offsets(lengths_to_offsets(~overlaps)))
    return left[concat_ranges(0, run_lengths) % 2 == 0]


class _PairIndex:
    """Inverted index from a token pair's merge rank to the positions where the pair occurs."""

    def __init__(self, size: int) -> None:
        self._rank_at = np.full(size, _NONE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Index the pairs at the given positions, replacing any previous entries."""
        self._rank_at[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        positions, ranks = positions[order], ranks[order]
        bounds = run_offsets(ranks).tolist()
        for rank, start, end in zip(
            ranks[bounds[:-1]].tolist(), bounds, bounds[1:], strict=False
        ):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._due, rank)
            self._postings[rank].append(positions[start:end])

    def remove(self, positions: np.ndarray) -> None:
        """Invalidate the pairs that start at the given positions."""
        self._rank_at[positions] = _NONE

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each rank with its sorted positions, including entries added during iteration."""
        while self._due:
            rank = heapq.heappop(self._due)
            positions = np.concatenate(self._postings.pop(rank))
            positions = np.sort(positions[self._rank_at[positions] == rank])
            if len(positions):
                yield rank, positions[run_offsets(positions)[:-1]]

"""Remove benchmark passages from training text using a suffix automaton of the benchmark items."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import merge_spans, to_struct_list_array, run_offsets
from farehouse.llm.steps import (
    append_computed_columns,
    select_with_row_key,
    join_by_row_key,
    row_key,
    materialize,
)
from farehouse.llm.suffix_automaton import ROOT, SuffixAutomaton
from farehouse.llm.texts import (
    TokenizedTexts,
    byte_class,
    split_words,
    to_bytes,
    remove_spans,
)
from farehouse.operators.frames import union_all

CONTAMINATION_COLUMNS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "hit_words": "array<struct<start: bigint, end: bigint>>",
    "item_ids": "array<string>",
    "clean_text": "string",
}
# Digits, lowercase letters and all non-ASCII bytes.
_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

BenchmarkItem = tuple[str | None, str]


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging a match: at least `min_words` words or `min_coverage` of an item."""

    min_words: int = 10
    min_coverage: float = 1.0

    def window(self, n_item_words: int) -> int:
        """Return how many consecutive words of an item must match to count as contamination."""
        return max(1, min(self.min_words, math.ceil(self.min_coverage * n_item_words)))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    max_shard_chars: int = 2_000_000,
) -> DataFrame:
    """Match texts against benchmark items (`item_id`, `text`) and add `CONTAMINATION_COLUMNS`.

    Words are compared after lowercasing A-Z and dropping ASCII punctuation. `hit_words` holds the
    contaminated word index ranges, `item_ids` lists the matched items, sorted as strings, and
    `clean_text` is the text with those ranges removed.

    Each automaton holds up to `max_shard_chars` characters of items, or a single oversized item,
    and is sent to every task. A benchmark that fits in one shard needs one pass and no shuffle.
    Larger benchmarks need one pass per shard, and hits from earlier passes are joined in.

    Null or empty texts and items have no words. Items with a null id are matched but not listed,
    and duplicate item ids are listed once. Each row is processed independently and in full, so
    ids, ties and duplicate rows have no effect. An empty benchmark matches nothing, and empty
    input produces empty output. Input columns are preserved unless an output column has the same
    name.
    """
    shards = _shard_benchmark(benchmark, max_shard_chars)
    first_shard = next(shards)
    hit_dfs = [
        materialize(
            _find_contaminated_docs(docs, _ContaminationMatcher(shard, thresholds))
        )
        for shard in shards
    ]
    matcher = _ContaminationMatcher(first_shard, thresholds)
    if not hit_dfs:
        return append_computed_columns(docs, matcher.examine, CONTAMINATION_COLUMNS)
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("hit_words", "item_ids")
    ]
    joined_df, hits_col = join_by_row_key(
        docs, union_all(hit_dfs).groupBy(*row_key()).agg(*agg_exprs)
    )
    return append_computed_columns(
        joined_df, matcher.examine, CONTAMINATION_COLUMNS, inputs=("text", hits_col)
    ).drop(hits_col)


def _shard_benchmark(
    benchmark: DataFrame, max_chars: int
) -> Iterator[list[BenchmarkItem]]:
    """Split the benchmark items into size-limited shards, always yielding at least one."""
    items_df = benchmark.filter("text != ''").select(
        F.col("item_id").cast("string"), "text"
    )
    shard, n_chars = [], 0
    for item_id, text in items_df.toLocalIterator():
        if shard and n_chars + len(text) > max_chars:
            yield shard
            shard, n_chars = [], 0
        shard.append((item_id, text))
        n_chars += len(text)
    yield shard


def _split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


class _ContaminationMatcher:
    """Suffix automaton over benchmark items, annotated with the states where item windows end."""

    def __init__(
        self, items: list[BenchmarkItem], thresholds: ContaminationThresholds
    ) -> None:
        words = _split_normalised_words(
            pa.array([text for _, text in items], pa.string())
        )
        sequences = [
            ids.tolist() for ids in np.split(words.ids, words.offsets[1:])[:-1]
        ]
        self.vocabulary = words.vocabulary
        self.automaton = automaton = SuffixAutomaton(sequences)
        self.shortest = min(
            (thresholds.window(len(ids)) for ids in sequences if ids), default=1
        )

        self.windows: dict[int, dict[int, set[str | None]]] = {}
        for (item_id, _), sequence in zip(items, sequences, strict=True):
            window_size = thresholds.window(len(sequence))
            for state in automaton.window_states(sequence, window_size):
                self.windows.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )

        # Map each state to the nearest state on its suffix-link path that ends a window.
        self.nearest = nearest = [ROOT] * len(automaton.length)
        for state in np.argsort(automaton.length)[1:].tolist():
            nearest[state] = (
                state if state in self.windows else nearest[automaton.link[state]]
            )

    def examine(
        self, texts: pa.Array, prior_hits: pa.StructArray | None = None
    ) -> dict:
        """Compute `CONTAMINATION_COLUMNS` for a batch, merging in hits from earlier passes."""
        words = _split_normalised_words(texts)
        spans: list[tuple[int, int, int]] = []
        matched_items: list[set[str | None]] = [set() for _ in range(len(texts))]
        for doc_idx, start, end, item_ids in self._leaks(words):
            spans.append((doc_idx, start, end))
            matched_items[doc_idx] |= item_ids
        for doc_idx, hits in enumerate(
            prior_hits.to_pylist() if prior_hits is not None else ()
        ):
            if hits:
                offset = words.offsets[doc_idx]
                spans += [
                    (doc_idx, offset + hit["start"], offset + hit["end"])
                    for hit in hits["hit_words"]
                ]
                matched_items[doc_idx].update(hits["item_ids"])

        doc_indices, starts, ends = merge_spans(
            *np.array(spans, np.int64).reshape(-1, 3).T
        )
        doc_offsets = words.offsets[doc_indices]
        return {
            "n_words": words.counts,
            "n_hit": np.bincount(doc_indices, ends - starts, len(texts)).astype(
                np.int64
            ),
            "hit_words": to_struct_list_array(
                doc_indices,
                len(texts),
                start=starts - doc_offsets,
                end=ends - doc_offsets,
            ),
            "item_ids": [sorted(item_ids - {None}) for item_ids in matched_items],
            "clean_text": remove_spans(
                *to_bytes(texts), words.starts[starts], words.ends[ends - 1]
            ),
        }

    def _leaks(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, set[str | None]]]:
        """Yield the document index, word range and item ids for every window match.

        An out-of-vocabulary word would reset the automaton to its root, so only runs of known
        words are scanned, and only those long enough to contain a window.
        """
        vocab_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        tokens = vocab_ids[words.ids]
        doc_indices = words.owners
        bounds = run_offsets(tokens >= 0, doc_indices)
        is_candidate = (np.diff(bounds) >= self.shortest) & (tokens[bounds[:-1]] >= 0)
        for run_start, run_end in np.column_stack([bounds[:-1], bounds[1:]])[
            is_candidate
        ].tolist():
            matches = self.automaton.longest_matches(tokens[run_start:run_end].tolist())
            for end, (state, match_length) in enumerate(matches, run_start + 1):
                while (state := self.nearest[state]) != ROOT:
                    for window_size, item_ids in self.windows[state].items():
                        if window_size <= match_length:
                            yield doc_indices[
                                run_start
                            ], end - window_size, end, item_ids
                    state = self.automaton.link[state]


def _find_contaminated_docs(
    docs: DataFrame, matcher: _ContaminationMatcher
) -> DataFrame:
    annotated_df = append_computed_columns(
        select_with_row_key(docs, "text"), matcher.examine, CONTAMINATION_COLUMNS
    )
    return annotated_df.filter("n_hit > 0").select(*row_key(), "hit_words", "item_ids")

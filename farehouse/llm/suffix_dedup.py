"""Remove duplicate substrings with a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted on their first `window` bytes only, most significant digit first. Each pass
splits the groups of suffixes that are equal so far, and a suffix in a singleton group is unique and
is dropped from the sort. The groups that remain at full depth are exactly the duplicate windows.

The leading digit is the window's anchor (minimizer): the minimum hash of its fixed-length
substrings. Equal windows share an anchor, as do long runs of adjacent windows, so Spark shuffles
one row per run instead of one per byte. The first pass shuffles no text; only runs that share an
anchor are fetched and sorted by their bytes. Hash collisions therefore cost time, but never change
the result.

Each pass emits the unique suffixes, and duplicates are derived as their complement. Copies of a
substring can therefore be counted instead of enumerated, however many there are.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    from_list_array,
    merge_spans,
    lengths_to_parent_indices,
    concat_ranges,
    to_struct_list_array,
    find_parent_indices,
)
from farehouse.llm.steps import (
    append_computed_columns,
    arrow_schema,
    split_batches,
    select_with_row_key,
    join_by_row_key,
    map_chunks,
    to_record_batch,
    materialize,
    align_batches_by_key,
    temp_workspace,
)
from farehouse.llm.suffix_digits import find_anchor_runs, find_unique_suffixes
from farehouse.llm.texts import (
    is_continuation_byte,
    extract_spans,
    to_bytes,
    remove_spans,
)
from farehouse.operators.frames import broadcast_if_small
from farehouse.schema import to_ddl
from farehouse.sources.location import Location

REPEAT_COLUMNS = {
    "n_bytes": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start: bigint, end: bigint>>",
    "kept_bytes": "binary",
}
_ROW_KEY_COLUMNS = {"doc": "bigint", "text_hash": "int"}
# A half-open range [start, end) of suffix positions in one document.
_RANGE_COLUMNS = {**_ROW_KEY_COLUMNS, "start": "int", "end": "int"}
# The bytes covered by a run of windows. The row key and `start` are valid only if `copies` is 1.
_SEGMENT_COLUMNS = {
    "anchor": "bigint",
    "text": "binary",
    "copies": "bigint",
    **_ROW_KEY_COLUMNS,
    "start": "int",
}
_SCAN_BYTES = 256 << 10
_SORT_BYTES = 1 << 20


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 200,
    whole_characters: bool = False,
    max_group_suffixes: int = 250_000,
) -> DataFrame:
    """Add `REPEAT_COLUMNS`, holding each text with all bytes in duplicate windows removed.

    A window is `window` bytes of UTF-8. It is a duplicate if it also occurs at any other position
    in the input, in the same document or another, and all its occurrences are removed. With
    `whole_characters`, spans expand to character boundaries so that `kept_bytes` can be cast to a
    string. Groups larger than `max_group_suffixes` are split further before any task sorts them.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Each row is a
    separate document: identical rows count as duplicates of each other, and ids may be null or
    non-unique. Empty input produces empty output. Other columns pass through, except that output
    columns overwrite existing columns of the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")
    texts = select_with_row_key(docs, "text")
    length, *longer_lengths = _anchor_lengths(window)
    with temp_workspace(docs) as workspace:
        unique_runs = materialize(
            _collect_ranges_by_document(
                _find_unique_anchor_runs(texts, window, length)
            ),
            workspace,
        )
        segments = _fetch_segments(
            texts.join(unique_runs, list(_ROW_KEY_COLUMNS), "left"), window, length
        )
        groups = _split_skewed_groups(
            segments, window, longer_lengths, max_group_suffixes, workspace
        )
        first_pass_ranges = unique_runs.select(
            *_ROW_KEY_COLUMNS, F.inline(F.arrays_zip("start", "end"))
        )
        unique_ranges = materialize(
            _collect_ranges_by_document(
                _sort_groups(groups, window).unionByName(first_pass_ranges)
            )
        )
    joined, ranges_col = join_by_row_key(docs, unique_ranges)
    return append_computed_columns(
        joined,
        lambda text, ranges: _remove_duplicate_spans(
            text, ranges, window, whole_characters
        ),
        REPEAT_COLUMNS,
        inputs=("text", ranges_col),
    ).drop(ranges_col)


def _anchor_lengths(window: int) -> list[int]:
    """Return ascending anchor lengths, ending with the full window.

    Longer anchors produce shorter runs but smaller groups.
    """
    return sorted({max(1, window * percent // 100) for percent in (32, 64, 88, 100)})


def _find_unique_anchor_runs(texts: DataFrame, window: int, length: int) -> DataFrame:
    """Return the ranges of suffixes whose anchor occurs once in the corpus (the first pass)."""

    def extract_runs(chunk: pa.RecordBatch) -> dict:
        data, offsets = to_bytes(chunk["text"])
        runs = find_anchor_runs(data, offsets, window, length)
        return {
            "anchor": runs.anchors,
            "places": runs.places,
            **{name: chunk[name].take(runs.owners) for name in _ROW_KEY_COLUMNS},
            "start": runs.starts - offsets[runs.owners],
            "end": runs.ends - offsets[runs.owners],
        }

    columns = {"anchor": "bigint", "places": "int", **_RANGE_COLUMNS}
    return (
        map_chunks(texts, extract_runs, columns, limit=_SCAN_BYTES)
        .groupBy("anchor")
        .agg(
            F.sum("places").alias("places"),
            *(F.min(name).alias(name) for name in _RANGE_COLUMNS),
        )
        .filter("places = 1")
        .select(*_RANGE_COLUMNS)
    )


def _collect_ranges_by_document(disjoint_ranges: DataFrame) -> DataFrame:
    """Collect each document's ranges into sorted `start` and `end` arrays, merging adjacent ones."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    return (
        disjoint_ranges.repartition(*_ROW_KEY_COLUMNS)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            F.sort_array(F.array_except(starts, ends)).alias("start"),
            F.sort_array(F.array_except(ends, starts)).alias("end"),
        )
    )


def _find_uncovered_windows(
    offsets: np.ndarray, starts: pa.ListArray, ends: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices and byte spans of the window runs outside each text's ranges."""
    (starts, range_offsets), (ends, _) = from_list_array(starts), from_list_array(ends)
    text_starts = offsets[lengths_to_parent_indices(np.diff(range_offsets))]
    tail_starts = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    gap_starts = np.sort(np.concatenate([offsets[:-1], ends + text_starts]))
    gap_ends = np.sort(np.concatenate([starts + text_starts, tail_starts]))
    is_nonempty = gap_starts < gap_ends
    return (
        find_parent_indices(offsets, gap_starts[is_nonempty]),
        gap_starts[is_nonempty],
        gap_ends[is_nonempty] + window - 1,
    )


def _fetch_segments(
    texts_with_ranges: DataFrame, window: int, length: int
) -> DataFrame:
    """Return segments for all suffixes that the first pass did not prove unique."""

    def extract_segments(chunk: pa.RecordBatch) -> dict:
        data, offsets = to_bytes(chunk["text"])
        text_indices, starts, ends = _find_uncovered_windows(
            offsets, chunk["start"], chunk["end"], window
        )
        spans = {
            "text": extract_spans(data, starts, ends),
            "copies": np.ones(len(text_indices), np.int64),
            **{name: chunk[name].take(text_indices) for name in _ROW_KEY_COLUMNS},
            "start": starts - offsets[text_indices],
        }
        return _split_into_segments(pa.record_batch(spans), window, length)

    n_windows = F.octet_length("text") - window + 1
    is_fully_unique = (F.get("start", 0) == 0) & (F.get("end", 0) == n_windows)
    candidates = texts_with_ranges.filter(~is_fully_unique.eqNullSafe(True))
    return map_chunks(candidates, extract_segments, _SEGMENT_COLUMNS, limit=_SCAN_BYTES)


def _split_into_segments(spans: pa.RecordBatch, window: int, length: int) -> dict:
    """Split text spans into one segment per run of windows with the same anchor."""
    data, offsets = to_bytes(spans["text"])
    runs = find_anchor_runs(data, offsets, window, length)
    return {
        "anchor": runs.anchors,
        "text": extract_spans(data, runs.starts, runs.ends + window - 1),
        **{
            name: spans[name].take(runs.owners)
            for name in ("copies", *_ROW_KEY_COLUMNS)
        },
        "start": spans["start"].to_numpy()[runs.owners]
        + runs.starts
        - offsets[runs.owners],
    }


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    position_aggs = [F.min(name).alias(name) for name in (*_ROW_KEY_COLUMNS, "start")]
    return segments.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )


def _split_skewed_groups(
    segments: DataFrame,
    window: int,
    anchor_lengths: list[int],
    max_suffixes: int,
    workspace: Location,
) -> DataFrame:
    """Re-key skewed groups with progressively longer anchors, deduplicating their segments."""
    unskewed_dfs = []
    segments = materialize(segments, workspace)
    for length in anchor_lengths:
        group_sizes = segments.groupBy("anchor").agg(
            F.sum(F.length("text") - window + 1).alias("size")
        )
        skewed_anchors = materialize(
            group_sizes.filter(F.col("size") > max_suffixes).select("anchor"), workspace
        )
        if not (n_skewed := skewed_anchors.count()):
            break
        skewed_anchors = broadcast_if_small(skewed_anchors, n_skewed)
        unskewed_dfs.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        rekeyed = map_chunks(
            _deduplicate_segments(segments.join(skewed_anchors, "anchor", "left_semi")),
            lambda chunk, length=length: _split_into_segments(chunk, window, length),
            _SEGMENT_COLUMNS,
            limit=_SCAN_BYTES,
        )
        segments = materialize(_deduplicate_segments(rekeyed), workspace)
    return reduce(DataFrame.unionByName, unskewed_dfs, segments)


def _sort_groups(segments: DataFrame, window: int) -> DataFrame:
    """Radix sort each anchor group by its bytes and return the ranges of its unique suffixes."""
    schema = arrow_schema(_RANGE_COLUMNS)

    def sort_partition(batches):
        for batch in align_batches_by_key(
            split_batches(batches, "text", _SORT_BYTES), "anchor"
        ):
            yield to_record_batch(_find_unique_ranges(batch, window), schema)

    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(sort_partition, to_ddl(_RANGE_COLUMNS))


def _find_unique_ranges(segments: pa.RecordBatch, window: int) -> dict:
    segment_ids = segments["text"].dictionary_encode().indices.to_numpy()
    copies = np.bincount(segment_ids, segments["copies"].to_numpy())
    distinct = segments.take(np.unique(segment_ids, return_index=True)[1])
    data, offsets = to_bytes(distinct["text"])
    n_windows = np.diff(offsets) - window + 1
    group_ids = np.repeat(
        distinct["anchor"].dictionary_encode().indices.to_numpy(), n_windows
    )
    unique_suffixes = find_unique_suffixes(
        data, concat_ranges(offsets[:-1], n_windows), group_ids, window
    )
    segment_indices, starts, ends = merge_spans(
        find_parent_indices(offsets, unique_suffixes),
        unique_suffixes,
        unique_suffixes + 1,
    )
    is_single_copy = copies[segment_indices] == 1
    segment_indices, starts, ends = (
        segment_indices[is_single_copy],
        starts[is_single_copy],
        ends[is_single_copy],
    )
    shift = distinct["start"].to_numpy()[segment_indices] - offsets[segment_indices]
    keys = {name: distinct[name].take(segment_indices) for name in _ROW_KEY_COLUMNS}
    return {**keys, "start": starts + shift, "end": ends + shift}


def _remove_duplicate_spans(
    texts: pa.Array, unique_ranges: pa.StructArray, window: int, whole_characters: bool
) -> dict:
    data, offsets = to_bytes(texts)
    *_, unique_starts, unique_ends = unique_ranges.flatten()
    text_indices, starts, ends = _find_uncovered_windows(
        offsets, unique_starts, unique_ends, window
    )
    if whole_characters:
        is_continuation = np.append(is_continuation_byte(data), False)
        is_continuation[offsets] = False
        while is_continuation[starts].any() or is_continuation[ends].any():
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    text_indices, starts, ends = merge_spans(text_indices, starts, ends)
    text_starts = offsets[text_indices]
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": np.bincount(text_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        "removed_spans": to_struct_list_array(
            text_indices, len(texts), start=starts - text_starts, end=ends - text_starts
        ),
        "kept_bytes": remove_spans(data, offsets, starts, ends),
    }

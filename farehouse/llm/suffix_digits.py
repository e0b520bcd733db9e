"""Radix sort keys for `suffix_dedup`: first the anchor (minimizer), then the suffix bytes."""

from dataclasses import dataclass

import numpy as np

from farehouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    find_parent_indices,
)

DIGIT_BYTES = 4
MAX_RUN_WINDOWS = 512


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share an anchor, as ranges of window start positions."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    places: np.ndarray
    """Number of positions where the anchor was selected. If 1, the run's windows are distinct."""


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, length: int
) -> AnchorRuns:
    """Group each text's windows into runs by the minimum hash of their `length`-byte substrings."""
    hashes_per_window = window - length + 1
    hashes = _hash_substrings(np.pad(data, (0, window)), length)
    minimizers = _rolling_reduce(np.minimum, hashes, hashes_per_window)
    tail_starts = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    minimizers[concat_ranges(tail_starts, offsets[1:] - tail_starts)] = minimizers[
        -1
    ] = 0

    change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
    boundaries = np.unique(np.concatenate([change_points, offsets, tail_starts]))
    text_indices = find_parent_indices(offsets, boundaries[:-1])
    n_parts = -(-np.diff(boundaries) // MAX_RUN_WINDOWS) * (
        boundaries[:-1] < tail_starts[text_indices]
    )
    run_indices = lengths_to_parent_indices(n_parts)
    starts = boundaries[run_indices] + concat_ranges(0, n_parts) * MAX_RUN_WINDOWS
    ends = np.minimum(starts + MAX_RUN_WINDOWS, boundaries[run_indices + 1])

    max_minimizers = _rolling_reduce(
        np.maximum, np.pad(minimizers, hashes_per_window - 1), hashes_per_window
    )
    selected_hashes = np.sort(hashes[hashes == max_minimizers])
    anchors = minimizers[starts]
    anchor_counts = np.searchsorted(
        selected_hashes, anchors, "right"
    ) - np.searchsorted(selected_hashes, anchors)
    return AnchorRuns(
        text_indices[run_indices], starts, ends, anchors.view(np.int64), anchor_counts
    )


def find_unique_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the sorted positions of suffixes whose first `depth` bytes are unique in their group.

    Each pass sorts the groups by the next digit and splits them where it changes.
    """
    padded = np.pad(data, (0, DIGIT_BYTES))
    digits = np.ndarray(len(data), ">u4", padded, strides=(1,)).astype(np.uint32)
    is_unique = np.zeros(len(data), bool)
    group_ids = group_ids.astype(np.int64)
    for byte_offset in range(0, depth, DIGIT_BYTES):
        excess_bits = 8 * max(0, byte_offset + DIGIT_BYTES - depth)
        keys = (
            group_ids << 8 * DIGIT_BYTES
            | digits[byte_offset:].take(suffixes) >> excess_bits
        )
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        is_singleton = is_boundary[:-1] & is_boundary[1:]
        is_unique[suffixes[is_singleton]] = True
        suffixes = suffixes[~is_singleton]
        group_ids = np.cumsum(is_boundary[:-1][~is_singleton])
    return np.flatnonzero(is_unique)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly doubling the hashed width."""
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    hashes = mix64(words.astype(np.uint64))
    while width < length:
        step = min(width, length - width)
        prefix_hashes = hashes[:-step] * GOLDEN_GAMMA
        hashes = (prefix_hashes ^ prefix_hashes >> 32) + hashes[step:]
        width += step
    return hashes


def _rolling_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the rolling minimum or maximum over `window_size` values by repeated doubling."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = reducer(values[:-step], values[step:])
        width += step
    return values

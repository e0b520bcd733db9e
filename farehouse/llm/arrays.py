"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

For n sequences, `offsets` has n + 1 entries, and sequence i is `offsets[i]:offsets[i + 1]`.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with SplitMix64. Distinct values never collide."""
    mixed = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def segmented_count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each sequence."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(first_key: np.ndarray, *other_keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all key arrays are constant."""
    is_boundary = np.ones(len(first_key) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [key[1:] != key[:-1] for key in (first_key, *other_keys)]
    )
    return np.flatnonzero(is_boundary)


def merge_spans(
    parent_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each sequence. Positions index the flat array."""
    order = np.argsort(starts, kind="stable")
    parent_indices = parent_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        parent_indices[1:] != parent_indices[:-1]
    )
    return (
        parent_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets, for use as a Spark array column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array. Nulls become empty sequences."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_struct_list_array(
    parent_indices: np.ndarray, n_parents: int, **fields
) -> pa.ListArray:
    """Build an array-of-struct column from field arrays that are sorted by parent index."""
    structs = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return to_list_array(
        structs, np.searchsorted(parent_indices, np.arange(n_parents + 1))
    )

"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as deltas from the block minimum. The bit width covers a configurable
percentile of the deltas; the high bits of outliers go into an exception list. All numbers are
little-endian:

    minimum u32, width u8, number of exceptions u8, bytes per exception u8
    `width` bit planes of 16 bytes, each with one bit of every value, least significant first
    per exception: its index in the block u8, then its high bits
"""

import math

import numpy as np

from farehouse.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

BLOCK_VALUES = 128
_PLANE_BYTES = BLOCK_VALUES // 8
_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_patches", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets, padding the final block with its last value."""
    padded = np.concatenate(
        [values, np.repeat(values[-1:], -len(values) % BLOCK_VALUES)]
    )
    blocks = padded.astype("<u4").reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    percentile_index = max(0, math.ceil(BLOCK_VALUES * percentile / 100) - 1)
    width = _bit_length(sorted_blocks[:, percentile_index] - minimum)
    deltas = blocks - minimum[:, None]
    high_bits = deltas >> width[:, None].astype(np.uint32)
    block_indices, positions = np.nonzero(high_bits)

    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"], headers["width"] = minimum, width
    headers["n_patches"] = np.bincount(block_indices, minlength=len(blocks))
    headers["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - minimum) - width + 7
    ) // 8

    planes = np.zeros((len(blocks), width.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte_lane = (deltas >> bit).astype(np.uint8).ravel()
        planes[:, bit] = np.packbits(byte_lane & 1 << bit % 8).reshape(-1, _PLANE_BYTES)
    high_bytes = (
        high_bits[block_indices, positions].astype("<u4").view(np.uint8).reshape(-1, 4)
    )
    patches = np.column_stack([positions.astype(np.uint8), high_bytes])

    section, offsets = _compute_block_layout(headers)
    data = np.empty(offsets[-1], np.uint8)
    data[section == 0] = headers.view(np.uint8)
    data[section == 1] = planes[_plane_mask(headers)].ravel()
    data[section == 2] = patches[_patch_byte_mask(headers)]
    return data, offsets


def decode_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks, including any padding values in the final block."""
    headers = (
        data[offsets[:-1, None] + np.arange(_HEADER.itemsize)].ravel().view(_HEADER)
    )
    section, _ = _compute_block_layout(headers)
    mask = _plane_mask(headers)
    planes = np.zeros((*mask.shape, _PLANE_BYTES), np.uint8)
    planes[mask] = data[section == 1].reshape(-1, _PLANE_BYTES)
    deltas = np.zeros(len(headers) * BLOCK_VALUES, np.uint32)
    for start_bit in range(0, planes.shape[1], 8):
        byte_lane = np.zeros(len(deltas), np.uint8)
        for bit in range(start_bit, min(start_bit + 8, planes.shape[1])):
            byte_lane |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit % 8)
        deltas |= byte_lane.astype(np.uint32) << start_bit

    mask = _patch_byte_mask(headers)
    patches = np.zeros(mask.shape, np.uint8)
    patches[mask] = data[section == 2]
    block_indices = lengths_to_parent_indices(headers["n_patches"])
    high_bits = patches[:, 1:].ravel().view("<u4")
    deltas[block_indices * BLOCK_VALUES + patches[:, 0]] |= (
        high_bits << headers["width"][block_indices]
    )
    return deltas + np.repeat(headers["minimum"], BLOCK_VALUES)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _compute_block_layout(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's section (0 = header, 1 = bit plane, 2 = patch) and the block offsets."""
    sizes = np.empty((len(headers), 3), np.int64)
    sizes[:, 0] = _HEADER.itemsize
    sizes[:, 1] = headers["width"] * np.int64(_PLANE_BYTES)
    sizes[:, 2] = headers["n_patches"] * (headers["high_bytes"] + np.int64(1))
    section_types = np.tile(np.arange(3, dtype=np.uint8), len(headers))
    return np.repeat(section_types, sizes.ravel()), lengths_to_offsets(
        sizes.sum(axis=1)
    )


def _plane_mask(headers: np.ndarray) -> np.ndarray:
    return np.arange(headers["width"].max(initial=0)) < headers["width"][:, None]


def _patch_byte_mask(headers: np.ndarray) -> np.ndarray:
    return (
        np.arange(5) <= np.repeat(headers["high_bytes"], headers["n_patches"])[:, None]
    )

"""DartMinHash (Christiani, 2020): signatures for estimating weighted Jaccard similarity.

Each element has its own strip of the (weight, rank) plane. Hashing generates points ("darts") in
the strip, averaging one per unit area, at the same positions for every set. A dart hits a set if
it falls within the set's weight for that element, and each dart is assigned to one signature
bucket. The probability that two sets share the same minimum-rank dart in a bucket equals their
weighted Jaccard similarity.

Only low-rank darts are generated, so a signature of length k costs about k log k darts plus one
pass over the elements, instead of k hashes per element.
"""

import math

import numpy as np

from farehouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
)

# The Poisson(1) CDF, scaled to the 64-bit hash range.
_POISSON_STEPS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(14)]) * 2.0**64
).astype(np.uint64)


def compute_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_sets: int,
    n_hashes: int,
) -> np.ndarray:
    """Return `n_hashes` dart fingerprints for each set of distinct, positively weighted hashes."""
    total_weights = np.bincount(set_ids, weights, n_sets)
    rank_limits = n_hashes * (math.log(n_hashes) + 2) / total_weights[set_ids]
    min_ranks = np.full((n_sets, n_hashes), np.inf)
    while len(set_ids):
        element_idx, buckets, ranks = _throw_darts(
            elements, weights, rank_limits, n_hashes
        )
        np.minimum.at(
            min_ranks.ravel(), set_ids[element_idx] * n_hashes + buckets, ranks
        )
        incomplete = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[incomplete]
        elements = elements[incomplete]
        weights = weights[incomplete]
        rank_limits = 2 * rank_limits[incomplete]
    return min_ranks.view(np.uint64)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band. Equal keys indicate the same band and darts."""
    by_band = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(by_band.shape[2]):
        keys = mix64(keys) ^ by_band[:, :, row]
    return keys.view(np.int64)


def _throw_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray, n_hashes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate darts up to `rank_limits` and return their element indices, buckets and ranks.

    Misses get an infinite rank. Region n of a strip starts at weight 2**n - 1 and has width 2**n.
    It is divided along the rank axis into cells of unit area.
    """
    n_regions = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_idx = lengths_to_parent_indices(n_regions)
    level = concat_ranges(0, n_regions)
    width = np.ldexp(1.0, level)
    region_seed = mix64(elements[element_idx] + level.view(np.uint64) * GOLDEN_GAMMA)
    scaled_limits = rank_limits[element_idx] * width
    covered_fraction = (weights[element_idx] + 1) / width - 1

    n_cells = np.ceil(scaled_limits).astype(np.int64)
    region_idx = lengths_to_parent_indices(n_cells)
    cell_start = concat_ranges(0, n_cells)
    cell_seed = mix64(region_seed[region_idx] + cell_start.view(np.uint64))

    n_darts = np.searchsorted(_POISSON_STEPS, cell_seed)
    cell_idx = lengths_to_parent_indices(n_darts)
    first_hash = mix64(cell_seed[cell_idx] + concat_ranges(0, n_darts).view(np.uint64))
    second_hash = mix64(first_hash).view(np.uint32).reshape(-1, 2)
    region_idx = region_idx[cell_idx]
    scaled_rank = cell_start[cell_idx] + (first_hash >> 11).view(np.int64) * 2.0**-53
    is_hit = (scaled_rank < scaled_limits[region_idx]) & (
        second_hash[:, 0] * 2.0**-32 < covered_fraction[region_idx]
    )
    buckets = second_hash[:, 1].astype(np.int64) * n_hashes >> 32
    return (
        element_idx[region_idx],
        buckets,
        np.where(is_hit, scaled_rank / width[region_idx], np.inf),
    )

"""DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element's hash seeds a Poisson process that generates points ("darts") in a (weight, rank)
quadrant. A dart hits a set if its weight is below the set's weight for that element. Each dart also
maps to one signature coordinate, which stores the hit with the minimum rank. The probability that
two sets match in a coordinate is exactly their weighted Jaccard similarity.

The quadrant is tiled with independently generated unit-area regions. Band 0 covers weights up to 1,
each subsequent band is as wide as all previous bands combined, and bands are split into layers by
rank. Only layers below the required rank limit are visited, so the cost is about ``k log k`` plus
the number of elements, rather than their product.
"""

import math

import numpy as np

from guildhall.llm.arrays import enumerate_ranges
from guildhall.llm.hashing import GOLDEN_GAMMA, mix64, to_unit_interval
from guildhall.llm.near_duplicates.shingles import WeightedSet

# Poisson(1) CDF: the probability that a unit-area region contains at most 0, 1, 2, ... darts.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])
_BANDS = 64


def compute_minhash(weighted_set: WeightedSet, length: int) -> np.ndarray:
    """Compute the signature of a non-empty set. Fastest when no weight is much less than 1."""
    # This limit yields enough hits to fill every coordinate with 95% probability.
    rank_limit = length * (math.log(length) + 3) / weighted_set.weights.sum()
    while True:
        darts, ranks = generate_darts(weighted_set, rank_limit)
        min_ranks = np.full(length, np.inf)
        np.minimum.at(
            min_ranks, (to_unit_interval(darts) * length).astype(np.intp), ranks
        )
        if min_ranks.max() < np.inf:
            return min_ranks.view(np.uint64)
        rank_limit *= 2


def generate_darts(
    weighted_set: WeightedSet, rank_limit: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and rank of every dart that hits the set with a rank below ``rank_limit``."""
    elements, weights = weighted_set
    element_idx, band = enumerate_ranges(
        1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    )
    width = np.exp2(np.maximum(band - 1, 0))
    coverage = (weights[element_idx] - width * (band > 0)) / width

    strip_idx, layer = enumerate_ranges(np.ceil(rank_limit * width).astype(np.int64))
    region_key = (layer * _BANDS + band[strip_idx]).view(np.uint64)
    region_hashes = mix64(elements[element_idx[strip_idx]] + region_key * GOLDEN_GAMMA)

    region_idx, dart_idx = enumerate_ranges(
        np.searchsorted(_POISSON_CDF, to_unit_interval(region_hashes))
    )
    strip_idx = strip_idx[region_idx]
    rank_hashes = mix64(
        region_hashes[region_idx] + (dart_idx + 1).view(np.uint64) * GOLDEN_GAMMA
    )
    ranks = (layer[region_idx] + to_unit_interval(rank_hashes)) / width[strip_idx]
    weight_hashes = mix64(rank_hashes)
    hits = (
        (ranks < rank_limit) & (to_unit_interval(weight_hashes) < coverage[strip_idx])
    ).nonzero()[0]
    return mix64(weight_hashes[hits]), ranks[hits]

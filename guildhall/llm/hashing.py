"""64-bit hashing of NumPy arrays. All arithmetic wraps on overflow."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of an unsigned integer matrix. Column order and count affect the hash."""
    hashes = np.full(len(rows), rows.shape[1] + 1, np.uint64)
    for column in rows.T:
        hashes *= GOLDEN_GAMMA
        hashes += column
    return mix64(hashes)


def to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to uniformly distributed floats in [0, 1)."""
    return (hashes >> 11).view(np.int64) * 2.0**-53

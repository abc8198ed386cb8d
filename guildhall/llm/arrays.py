"""Helpers for representing ragged ranges as flat NumPy arrays."""

import numpy as np


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one flat array."""
    offsets = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return offsets + np.arange(len(offsets))


def enumerate_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with 0 <= j < ``counts[i]`` as two parallel arrays."""
    range_ids = np.arange(len(counts)).repeat(counts)
    return range_ids, np.arange(len(range_ids)) - (counts.cumsum() - counts)[range_ids]

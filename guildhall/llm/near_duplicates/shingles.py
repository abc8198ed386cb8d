"""Represent a text as a set of word shingles (n-grams) weighted by occurrence count."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from guildhall.llm.hashing import hash_rows


class WeightedSet(NamedTuple):
    """Distinct 64-bit ``elements`` in ascending order, with positive ``weights``."""

    elements: np.ndarray
    weights: np.ndarray


def shingle(text: bytes, width: int) -> WeightedSet:
    """Hash and count shingles of ``width`` words. A shorter or empty text yields one shingle."""
    words = text.split() or [b""]
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_hashes = hash_rows(sliding_window_view(word_hashes, min(width, len(words))))
    return WeightedSet(*np.unique(shingle_hashes, return_counts=True))


def weighted_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the sum of element-wise minimum weights divided by the sum of maximum weights."""
    indices = np.searchsorted(right.elements, left.elements).clip(
        max=len(right.elements) - 1
    )
    is_shared = right.elements[indices] == left.elements
    intersection = np.minimum(left.weights, right.weights[indices])[is_shared].sum()
    return float(
        intersection / (left.weights.sum() + right.weights.sum() - intersection)
    )


def parity_bitmap(weighted_set: WeightedSet, num_words: int) -> np.ndarray:
    """Build a bitmap of ``num_words`` 64-bit words, toggling an element's bit on each occurrence.

    The Hamming distance between two bitmaps is a lower bound on the L1 distance between their sets.
    """
    bit_indices = (
        weighted_set.elements[weighted_set.weights % 2 == 1] % (64 * num_words)
    ).astype(np.intp)
    return np.packbits(np.bincount(bit_indices, minlength=64 * num_words) % 2).view(
        np.int64
    )

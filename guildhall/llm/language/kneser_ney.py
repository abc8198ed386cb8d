"""An interpolated Kneser-Ney model (Chen and Goodman, 1998) stored in sorted arrays of hashes."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from guildhall.llm.hashing import hash_rows

# Unigrams back off to a uniform distribution over this many symbols.
ALPHABET_SIZE = 65_536
# Fallback when the discount cannot be estimated from the counts of counts.
DEFAULT_DISCOUNT = 0.75


@dataclass(frozen=True)
class HashArray:
    """A binary-search lookup table keyed by 64-bit hash, using 12 bytes per entry."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash in ``keys``, or ``default`` where it is not found."""
        indices = np.searchsorted(self.hashes, keys).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities and context backoff weights per order, unigrams first."""

    shares: tuple[HashArray, ...]
    back_offs: tuple[HashArray, ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Fit a model to distinct highest-order n-grams (one per row) and their positive counts.

        Lower orders use continuation counts: the number of distinct symbols preceding an n-gram.
        """
        probability_tables, backoff_tables = [], []
        while ngrams.shape[1]:
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else DEFAULT_DISCOUNT
            contexts, context_ids = np.unique(
                hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, weights=counts)
            hashes, sort_order = np.unique(hash_rows(ngrams), return_index=True)
            probabilities = (counts - discount) / totals[context_ids]
            probability_tables.append(
                HashArray(hashes, probabilities[sort_order].astype(np.float32))
            )
            backoff_weights = discount * np.bincount(context_ids) / totals
            backoff_tables.append(
                HashArray(contexts, backoff_weights.astype(np.float32))
            )
            suffixes = ngrams[:, 1:]
            _, indices, counts = np.unique(
                hash_rows(suffixes), return_index=True, return_counts=True
            )
            ngrams = suffixes[indices]
        return cls(tuple(reversed(probability_tables)), tuple(reversed(backoff_tables)))


def compute_surprisals(models: list[KneserNey], ngrams: np.ndarray) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last symbol, with shape (models, n-grams)."""
    probabilities = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for level in range(ngrams.shape[1]):
        suffixes = ngrams[:, -level - 1 :]
        hashes, ngram_ids = np.unique(hash_rows(suffixes), return_inverse=True)
        contexts, context_ids = np.unique(
            hash_rows(suffixes[:, :-1]), return_inverse=True
        )
        for probability, model in zip(probabilities, models, strict=True):
            probability *= model.back_offs[level].get(contexts, 1)[context_ids]
            probability += model.shares[level].get(hashes, 0)[ngram_ids]
    return -np.log2(probabilities)

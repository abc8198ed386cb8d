"""Character n-gram extraction.

Letters and combining marks are lowercased, and each run of other characters collapses to one
space, so digits, punctuation and layout do not affect language identification.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from guildhall.llm.hashing import hash_rows

# Maximum number of n-grams per batch, regardless of text length.
GRAMS_AT_ONCE = 1 << 20

_SPACE = ord(" ")
# Start-of-text padding symbol. Used only as context and never predicted.
_START = 0


class NGramBatch(NamedTuple):
    """A batch of n-grams. N-gram i is ``distinct[which[i]]`` and belongs to text ``owners[i]``."""

    distinct: np.ndarray
    which: np.ndarray
    owners: np.ndarray


@cache
def _build_symbol_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    letters = [
        c for c in map(chr, range(len(table))) if unicodedata.category(c)[0] in "LM"
    ]
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table


def symbols(text: str) -> np.ndarray:
    """Return the normalised code points of a text, with a space after its last letter."""
    normalised = _build_symbol_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    )
    is_letter = normalised != _SPACE
    return normalised[1:].compress(is_letter[1:] | is_letter[:-1])


def extract_ngrams(texts: Sequence[str], order: int) -> Iterator[NGramBatch]:
    """Yield batches with one n-gram per symbol: the symbol and the ``order`` - 1 preceding it."""
    padding = np.full(order - 1, _START, np.uint32)
    sequences = [symbols(text) for text in texts]
    if not any(map(len, sequences)):
        return
    padded = np.concatenate(
        [part for sequence in sequences for part in (padding, sequence)]
    )
    ends = np.cumsum([len(sequence) for sequence in sequences])
    windows = sliding_window_view(padded, order)
    offset = 0
    for start in range(0, len(windows), GRAMS_AT_ONCE):
        batch = windows[start : start + GRAMS_AT_ONCE]
        positions = (batch[:, -1] != _START).nonzero()[0]
        codes, hashes = pd.factorize(hash_rows(batch)[positions], size_hint=1 << 15)
        distinct_positions = np.empty(len(hashes), np.intp)
        distinct_positions[codes] = positions
        counts = np.diff(ends.clip(offset, offset + len(positions)), prepend=offset)
        offset += len(positions)
        yield NGramBatch(
            batch[distinct_positions], codes, np.arange(len(texts)).repeat(counts)
        )

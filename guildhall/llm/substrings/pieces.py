"""Split text into chunks so that adjacent suffixes can be shuffled together.

Only the first ``length`` bytes of a suffix matter. Its leading sort key is its signature, a
minimizer: the lowest hash of any window of half that length within those bytes. Equal suffixes
have equal signatures, as do most adjacent suffixes in a text. A chunk is a run of suffixes with
the same signature. It stores their bytes once, instead of shuffling ``length`` bytes per suffix.
"""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
from xxhash import xxh3_128_digest

from guildhall.llm.hashing import GOLDEN_GAMMA, mix64

# Longer runs of one signature occur only in periodic text, and are split at this limit.
MAX_SUFFIXES_PER_CHUNK = 2_048
# Long texts are hashed in batches of this many suffixes.
SUFFIX_BATCH_SIZE = 1 << 16

CHUNK_SCHEMA = (
    "signature long, digest binary, start long, suffixes int, may_repeat_itself boolean"
)


def split_into_chunks(
    text: bytes, length: int, width: int = 1
) -> Iterator[tuple[int, bytes, int, int, bool]]:
    """Yield ``CHUNK_SCHEMA`` rows covering each suffix of at least ``length`` symbols exactly once.

    Each symbol is ``width`` bytes, and ``start`` is an offset in symbols. A chunk can contain
    duplicate suffixes only if ``may_repeat_itself`` is set.
    """
    window_size = length // 2
    symbols = np.frombuffer(text, f"<u{width}")
    for offset in range(0, len(symbols) - length + 1, SUFFIX_BATCH_SIZE):
        batch = symbols[offset : offset + SUFFIX_BATCH_SIZE + length - 1]
        hashes = _rolling_hashes(batch, window_size)
        signatures = _sliding_minimum(hashes, length - window_size + 1)
        is_run_start = np.concatenate(([True], signatures[1:] != signatures[:-1]))
        # If the signature is unchanged after the minimizer slides out, that window occurs again.
        minimizer_repeats = np.concatenate(
            ([False], hashes[: len(signatures) - 1] == signatures[1:])
        )
        run_starts = is_run_start.nonzero()[0]
        boundaries = [*(run_starts + offset).tolist(), offset + len(signatures)]
        repeat_flags = np.logical_or.reduceat(minimizer_repeats, run_starts).tolist()
        runs = zip(
            signatures[run_starts].tolist(),
            pairwise(boundaries),
            repeat_flags,
            strict=True,
        )
        for signature, (run_start, run_end), may_repeat_itself in runs:
            for start in range(run_start, run_end, MAX_SUFFIXES_PER_CHUNK):
                count = min(run_end - start, MAX_SUFFIXES_PER_CHUNK)
                digest = xxh3_128_digest(
                    text[start * width : (start + count + length - 1) * width]
                )
                yield signature, digest, start, count, may_repeat_itself


@cache
def _hash_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of the hash base and their inverses, modulo 2^64."""
    bases = int(GOLDEN_GAMMA), pow(int(GOLDEN_GAMMA), -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def _rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``window_size`` symbols, using prefix sums."""
    powers, inverses = _hash_base_powers(1 << len(symbols).bit_length())
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=prefix_sums[1:])
    window_sums = prefix_sums[window_size:] - prefix_sums[:-window_size]
    return mix64(window_sums * inverses[: len(window_sums)]).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each window of ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

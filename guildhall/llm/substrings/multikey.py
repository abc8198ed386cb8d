"""Multikey quicksort (Bentley and Sedgewick, 1997) of suffixes, vectorized over unsorted ranges."""

import numpy as np

from guildhall.llm.arrays import expand_ranges

TOKEN_BYTES = 8
# Full suffixes are compared in blocks of about this size so that they fit in the CPU cache.
BLOCK_BYTES = 1 << 17


def sort_suffixes(
    text: bytes,
    starts: np.ndarray,
    sizes: np.ndarray,
    length: int,
    origins: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``length`` bytes.

    Every suffix must have at least ``length`` bytes. ``starts`` consists of consecutive ranges with
    the given positive ``sizes``, each sorted independently. Returns the suffix array, as indices
    into ``starts``, and a mask of the entries that have a duplicate. If ``origins`` is given, only
    duplicates from a different origin count.

    Each iteration does a three-way partition of every unsorted range around an eight-byte pivot
    token, and the equal partition advances to the next token. A range that does not split skips
    ahead past its common prefix.
    """
    order = np.empty(len(starts), np.int64)
    is_run_start = np.zeros(len(starts), bool)
    tokens = np.ndarray(len(text) - TOKEN_BYTES + 1, ">u8", text, strides=1).astype(
        np.uint64
    )
    rng = np.random.default_rng(0)
    # Concatenated indices of the unsorted ranges. Each range tracks its starting rank, its size and
    # its depth (the number of leading bytes known to be equal).
    indices = np.arange(len(starts))
    ranks = np.cumsum(sizes) - sizes
    depths = np.zeros_like(sizes)
    while len(indices):
        offsets = np.cumsum(sizes) - sizes
        keys = tokens[
            starts[indices] + np.repeat(np.minimum(depths, length - TOKEN_BYTES), sizes)
        ]
        pivots = np.repeat(keys[offsets + rng.integers(1 << 62) % sizes], sizes)
        is_lower, is_equal = keys < pivots, keys == pivots
        num_lower = np.add.reduceat(is_lower, offsets, dtype=np.int64)
        num_equal = np.add.reduceat(is_equal, offsets, dtype=np.int64)
        next_depths = depths + TOKEN_BYTES
        is_unsplit = (num_equal == sizes) & (sizes > 1)
        is_unsplit &= next_depths < length
        unsplit_starts = starts[indices[np.repeat(is_unsplit, sizes)]]
        prefix_lengths = _common_prefix_lengths(
            text, unsplit_starts, sizes[is_unsplit], length
        )
        next_depths[is_unsplit] = np.maximum(next_depths[is_unsplit], prefix_lengths)
        indices = np.concatenate(
            (indices[is_lower], indices[is_equal], indices[~(is_lower | is_equal)])
        )
        ranks = np.concatenate(
            (ranks, ranks + num_lower, ranks + num_lower + num_equal)
        )
        sizes = np.concatenate((num_lower, num_equal, sizes - num_lower - num_equal))
        depths = np.concatenate((depths, next_depths, depths))

        is_unsorted = (sizes > 1) & (depths < length)
        finished = ((sizes > 0) & ~is_unsorted).nonzero()[0]
        is_pending = np.repeat(is_unsorted, sizes)
        order[expand_ranges(ranks[finished], sizes[finished])] = indices[~is_pending]
        is_run_start[ranks[finished]] = True
        indices = indices[is_pending]
        ranks = ranks[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]

    run_starts = is_run_start.nonzero()[0]
    ranked_origins = order if origins is None else origins[order]
    has_duplicates = np.minimum.reduceat(
        ranked_origins, run_starts
    ) < np.maximum.reduceat(ranked_origins, run_starts)
    return order, has_duplicates[np.cumsum(is_run_start) - 1]


def _common_prefix_lengths(
    text: bytes, starts: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Return the length in bytes of each range's common prefix.

    Only whole tokens count, and a suffix's last token is always excluded.
    """
    num_tokens = length // TOKEN_BYTES
    block_size = BLOCK_BYTES // length + 1
    suffixes = np.ndarray(
        len(text) - length + 1, f"V{num_tokens * TOKEN_BYTES}", text, strides=1
    )
    lcp_with_next = np.empty(len(starts), np.int64)
    ends = np.cumsum(sizes)
    for offset in range(0, len(starts) - 1, block_size):
        tokens = (
            suffixes[starts[offset : offset + block_size + 1]]
            .view(np.uint64)
            .reshape(-1, num_tokens)
        )
        mismatches = tokens[1:] != tokens[:-1]
        mismatches[:, -1] = True
        lcp_with_next[offset : offset + len(mismatches)] = mismatches.argmax(axis=1)
    lcp_with_next[ends - 1] = num_tokens
    return np.minimum.reduceat(lcp_with_next, ends - sizes) * TOKEN_BYTES

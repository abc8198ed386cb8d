"""Executor-side logic for range-partitioning suffixes into buckets and sorting each bucket.

Suffixes are ordered by signature, then by their leading bytes, then by the digest of their chunk.
The digest lets splitters spread a string shared by many chunks across buckets to avoid skew.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guildhall.llm.arrays import expand_ranges
from guildhall.llm.substrings.matching import MatchConfig
from guildhall.llm.substrings.multikey import sort_suffixes

# Each row is a chunk or its slice from ``offset``; ``wanted`` is a byte mask with a 1 for each
# suffix assigned to the bucket. Equal suffixes with the same ``origin`` do not count as duplicates
# of each other; ``origin`` is null when all equal suffixes count.
ROUTED_SCHEMA = (
    "bucket int, signature long, digest binary, is_copied boolean, origin long, offset int, "
    "wanted binary, content binary"
)
# Each row is either a range of duplicate symbols in a chunk, or a bucket's first or last suffix
# with its bytes in ``edge``.
MATCH_SCHEMA = (
    "bucket int, origin long, digest binary, first long, end long, edge binary"
)


class Splitter(NamedTuple):
    """The inclusive upper bound of a bucket's key range."""

    signature: int
    content: bytes
    digest: bytes


def route_to_buckets(
    chunks: Iterator[tuple], splitters: Sequence[Splitter], config: MatchConfig
) -> Iterator[tuple]:
    """Yield ``ROUTED_SCHEMA`` rows. A chunk is split only if a splitter shares its signature."""
    signatures = [splitter.signature for splitter in splitters]
    size = config.size
    for signature, digest, is_copied, origin, content in chunks:
        starts = range(0, len(content) - size + 1, config.width)
        low, high = bisect_left(signatures, signature), bisect_right(
            signatures, signature
        )
        if low == high:
            yield low, signature, digest, is_copied, origin, 0, b"\x01" * len(
                starts
            ), content
            continue
        keys = ((signature, content[start : start + size], digest) for start in starts)
        buckets = np.array([bisect_left(splitters, key, low, high) for key in keys])
        for bucket in np.unique(buckets).tolist():
            mask = (buckets == bucket).tobytes()
            first, last = mask.index(1), mask.rindex(1)
            mask_slice = mask[first : last + 1]
            content_slice = config.part(content, first, last - first + 1)
            yield bucket, signature, digest, is_copied, origin, first, mask_slice, content_slice


def find_repeats_in_bucket(
    chunks: pa.Table, config: MatchConfig, schema: pa.Schema
) -> pa.Table:
    """Sort a bucket's suffixes and return ``MATCH_SCHEMA`` rows.

    A suffix is a duplicate if it ties with another in sort order, or its chunk has multiple copies.
    """
    chunks, length, width = chunks.sort_by("signature"), config.length, config.width
    text = b"".join(chunks["content"].to_pylist())
    sizes, counts = (
        pc.binary_length(chunks[name]).to_numpy() for name in ("content", "wanted")
    )
    in_bucket = np.frombuffer(b"".join(chunks["wanted"].to_pylist()), bool)
    chunk_starts = (np.cumsum(sizes, dtype=np.int64) - sizes) // width
    starts = expand_ranges(chunk_starts, counts)[in_bucket]
    chunk_indices = np.repeat(np.arange(len(chunks)), counts)[in_bucket]
    origins = (
        None if config.within_texts else chunks["origin"].to_numpy()[chunk_indices]
    )

    def get_suffix_bytes(suffix: int) -> bytes:
        return config.part(text, starts[suffix])

    signature_ranks = np.unique(chunks["signature"].to_numpy(), return_inverse=True)[1]
    signature_counts = np.bincount(signature_ranks[chunk_indices])
    order, is_tied = sort_suffixes(
        text, starts * width, signature_counts, config.size, origins
    )
    is_duplicate = chunks["is_copied"].to_numpy()[chunk_indices]
    is_duplicate[order[is_tied]] = True
    boundaries = (
        order[[0, -1]]
        if origins is None
        else _select_boundary_suffixes(order, origins, get_suffix_bytes)
    )

    # Merge a chunk's overlapping duplicates into one range, regardless of suffixes between them.
    duplicates = is_duplicate.nonzero()[0]
    is_range_start = np.diff(chunk_indices[duplicates], prepend=-1) != 0
    is_range_start |= np.diff(starts[duplicates], prepend=0) > length
    first_suffixes, last_suffixes = (
        np.concatenate((duplicates[mask], boundaries))
        for mask in (is_range_start, np.roll(is_range_start, -1))
    )
    range_chunk_indices = chunk_indices[first_suffixes]
    shifts = (
        chunks["offset"].to_numpy()[range_chunk_indices]
        - chunk_starts[range_chunk_indices]
    )
    columns = [
        chunks["bucket"].take(range_chunk_indices),
        chunks["origin"].take(range_chunk_indices),
        chunks["digest"].take(range_chunk_indices),
        starts[first_suffixes] + shifts,
        starts[last_suffixes] + shifts + length,
        [None] * is_range_start.sum()
        + [get_suffix_bytes(suffix) for suffix in boundaries],
    ]
    return pa.table(columns, schema=schema)


def _select_boundary_suffixes(
    order: np.ndarray, origins: np.ndarray, get_suffix_bytes: Callable[[int], bytes]
) -> np.ndarray:
    """Select representatives of the bucket's first and last runs of equal suffixes.

    A run with multiple origins is already a duplicate, and two of its suffixes are enough to signal
    that to other buckets. A single-origin run is returned in full, because whether its suffixes are
    duplicates still depends on the other buckets.
    """
    boundaries = []
    for scan_order in (order, order[::-1]):
        run = np.fromiter(next(groupby(scan_order, get_suffix_bytes))[1], np.int64)
        min_idx = origins[run].argmin()
        max_idx = origins[run].argmax()
        boundaries.append(run if min_idx == max_idx else run[[min_idx, max_idx]])
    return np.concatenate(boundaries)

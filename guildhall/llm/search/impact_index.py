"""An impact-ordered index shard with score-at-a-time traversal and safe early termination.

Each dimension is a term, and a vector's component is its impact on that term. Impacts are quantized
to a few levels; vectors with the same dimension and level form a segment, and segments are sorted
by descending magnitude. A search accumulates whole segments in that order. The unprocessed part of
a vector is its residual, and by the Cauchy-Schwarz inequality its score can change by at most the
residual norm times the query norm. A vector is pruned if its upper bound is below the current top-k
threshold. A query terminates once only a few candidates remain, and those are rescored exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

# Number of impact quantization levels per sign.
QUANTIZATION_LEVELS = 48
# Number of early termination checks per search, evenly spaced over the postings.
MAX_PROOF_ATTEMPTS = 8
# A query terminates once at most this many candidates remain per requested result.
RESCORED_PER_RESULT = 16
# Number of queries per pass over the segments; their accumulators should fit in the CPU cache.
QUERY_BATCH_SIZE = 128
# Safety margin on the score bounds, well above any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ImpactIndex:
    """An index of ``vectors`` sorted by ``ids``, with segments in descending impact order.

    Segment ``s`` has impact ``impacts[s]`` on ``terms[s]`` for ``postings[ends[s-1]:ends[s]]``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    ends: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        """Build an index from integer vectors. Impacts that round to zero get no posting."""
        step = max(
            np.ceil(np.abs(vectors.astype(float)).max(initial=0) / QUANTIZATION_LEVELS),
            1,
        )
        levels = np.rint(vectors / step)
        rows, terms = np.nonzero(levels)
        levels = levels[rows, terms]
        order = np.lexsort((levels, terms, -np.abs(levels)))
        rows = rows[order]
        terms = terms[order]
        levels = levels[order]
        is_segment_end = (np.diff(terms, append=-1) != 0) | (
            np.diff(levels, append=0) != 0
        )
        ends = 1 + is_segment_end.nonzero()[0]
        return cls(
            ids,
            vectors,
            terms[is_segment_end],
            levels[is_segment_end] * step,
            ends,
            rows,
        )

    def top_k(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each query's top ``k`` as (query index, id, exact score); lower ids win ties."""
        queries = pad_or_truncate(queries, self.vectors.shape[1])
        if (
            _l2_norms(queries).max(initial=0) * _l2_norms(self.vectors).max(initial=0)
            >= 2.0**63
        ):
            raise OverflowError(
                "scores may exceed 64 bits; quantize with a smaller scale"
            )
        search_k = k if excluded_ids is None else k + 1
        for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[batch_start : batch_start + QUERY_BATCH_SIZE]
            for offset, rows, _ in self.possible_members(batch, search_k):
                query_idx = batch_start + offset
                if excluded_ids is not None:
                    rows = rows[self.ids[rows] != excluded_ids[query_idx]]
                scores = self.vectors[rows] @ queries[query_idx]
                for hit_idx in np.argsort(-scores, kind="stable")[:k]:
                    yield query_idx, int(self.ids[rows[hit_idx]]), int(scores[hit_idx])

    def possible_members(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield (query index, top-k candidate rows, number of segments read) for each query."""
        query_indices = np.arange(len(queries))
        weights = np.ascontiguousarray(queries.T, float)
        scores = np.zeros((len(self.ids), len(queries)))
        residuals = self.vectors.astype(float)
        tolerance = _ROUNDING_TOLERANCE * _l2_norms(residuals).max()
        segments = np.split(self.postings, self.ends)
        cursor = 0
        for stop in self._proof_points():
            for rows, term, impact in zip(
                segments[cursor:stop],
                self.terms[cursor:stop],
                self.impacts[cursor:stop],
                strict=True,
            ):
                scores[rows] += impact * weights[term]
                residuals[rows, term] -= impact
            cursor = stop
            error_bounds = np.outer(
                _l2_norms(residuals) + tolerance, _l2_norms(weights.T)
            )
            is_candidate = scores + error_bounds >= self._score_to_beat(
                scores, weights, k
            )
            is_done = (is_candidate.sum(axis=0) <= RESCORED_PER_RESULT * k) | (
                cursor == len(self.ends)
            )
            for column in is_done.nonzero()[0]:
                yield int(query_indices[column]), is_candidate[:, column].nonzero()[
                    0
                ], cursor
            if is_done.all():
                return
            query_indices = query_indices[~is_done]
            weights = weights.compress(~is_done, axis=1)
            scores = scores.compress(~is_done, axis=1)

    def _score_to_beat(
        self, scores: np.ndarray, weights: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's k-th best full score among its top ``2 * k`` by partial score."""
        cutoff = max(len(scores) - 2 * k, 0)
        top_rows = np.argpartition(np.ascontiguousarray(scores.T), cutoff)[:, cutoff:]
        full_scores = np.sort(
            np.einsum("qld,dq->ql", self.vectors[top_rows].astype(float), weights)
        )
        return full_scores[:, max(full_scores.shape[1] - k, 0)]

    def _proof_points(self) -> list[int]:
        posting_offsets = (
            np.arange(1, MAX_PROOF_ATTEMPTS) * len(self.postings) / MAX_PROOF_ATTEMPTS
        )
        return sorted(
            {*np.searchsorted(self.ends, posting_offsets).tolist(), len(self.ends)}
        )


def pad_or_truncate(vectors: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width``, to match the vectors they are scored against."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(width - vectors.shape[1], 0))))


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors, dtype=float).sum(axis=1))

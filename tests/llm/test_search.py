"""Vector search matches brute force and terminates early when the top k is provably covered."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from guildhall.llm import queries
from guildhall.llm.definitions import NEAREST_VECTORS_SQL
from guildhall.llm.search import build_index, quantize, search
from guildhall.llm.search.impact_index import ImpactIndex
from guildhall.operators.frames import create_literal_df
from tests.llm.support import assert_matches_corpus_sql, with_conflicting_columns
from tests.support.results import assert_rows_equal

VECTOR_COLUMNS = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict, query_vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = {
            i: sum(map(int.__mul__, query, v))
            for i, v in vectors.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        results += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return results


def matrices(highest: int) -> st.SearchStrategy:
    shapes = st.tuples(st.integers(1, 150), st.integers(0, 6))
    return arrays(np.int64, shapes, elements=st.integers(-highest, highest))


@settings(deadline=None, max_examples=60)
@given(st.sampled_from([1, 40, 10**8]).flatmap(matrices), st.integers(1, 4))
def test_single_shard_returns_exact_top_k(vectors, k):
    ids = np.arange(len(vectors))
    actual = ImpactIndex.of(ids, vectors).top_k(vectors[:9], k, ids[:9])
    vectors_by_id = dict(enumerate(vectors.tolist()))
    expected = brute_force_top_k(
        vectors_by_id, dict(enumerate(vectors[:9].tolist())), k
    )
    assert sorted(actual) == sorted(
        (query_id, i, score) for query_id, _, i, score in expected
    )


def test_early_termination_skips_low_impact_segments():
    vectors = (np.random.default_rng(1).laplace(size=(3_000, 32)) * 20).astype(np.int64)
    index = ImpactIndex.of(np.arange(len(vectors)), vectors)
    assert (np.diff(np.abs(index.impacts)) <= 0).all()
    for query_idx, candidates, segments_read in index.possible_members(vectors[:20], 5):
        assert segments_read < len(index.ends) and len(candidates) <= 80
        assert set(np.argsort(-vectors @ vectors[query_idx])[:5]) <= set(candidates)


def test_raises_on_int64_score_overflow():
    large_vectors = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        list(ImpactIndex.of(np.arange(2), large_vectors).top_k(large_vectors, 1))


def test_handles_skew_and_edge_case_rows_across_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = dict(enumerate(rng.integers(-9, 9, (200, 5)).tolist()))
    vectors |= dict.fromkeys(range(200, 300), [8, 8, -8, 0, 8]) | {
        300: [],
        301: [9] * 7,
        -1: [1],
    }
    edge_cases = [
        (None, [99]),
        (400, None),
        (401, [99, None]),
        (5, vectors[5]),
        (6, [99] * 5),
    ]
    df = create_literal_df(spark, [*vectors.items(), *edge_cases], VECTOR_COLUMNS)
    df = with_conflicting_columns(df, "shard", "block", "score")
    result_df = search(
        build_index(df, 70), df, k=3, exclude_own_id=True, block_size=120
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, vectors, 3))


def test_empty_index_or_query_set_returns_no_rows(spark):
    df = create_literal_df(spark, [(1, [1, 2])], VECTOR_COLUMNS)
    assert search(build_index(df.limit(0)), df, 3).count() == 0
    assert search(index := build_index(df), df.limit(0), 3).count() == 0
    assert_rows_equal(search(index, df, 3), [(1, 1, 1, 5)])


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [
        [0.5, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [0.0, float("-inf")],
    ]
    df = create_literal_df(spark, zip(embeddings), "embedding array<float>")
    actual = df.select(quantize(F.col("embedding"), 256)).collect()
    assert [row[0] for row in actual] == [[128, -1], [], None, None, None, None]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.find_nearest_vectors(spark, sample_dir)
    assert_matches_corpus_sql(result_df, NEAREST_VECTORS_SQL, sample_dir)

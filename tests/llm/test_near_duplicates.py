"""Tests that MinHash estimates weighted Jaccard similarity and clusters match an all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from guildhall.llm import queries
from guildhall.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from guildhall.llm.near_duplicates.darts import compute_minhash, generate_darts
from guildhall.llm.near_duplicates.shingles import (
    WeightedSet,
    shingle,
    weighted_jaccard,
)
from tests.llm.support import create_corpus_database, random_text, create_texts_df
from tests.support.results import assert_rows_equal, collect_by_key


def brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    shingle_counts = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        shingle_counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    clusters = {doc_id: doc_id for doc_id in shingle_counts}
    for (a, first), (b, second) in combinations(shingle_counts.items(), 2):
        overlap = sum(
            min(first[ngram], second[ngram]) for ngram in first.keys() & second.keys()
        )
        if clusters[a] != clusters[b] and 5 * overlap >= 4 * (
            first.total() + second.total() - overlap
        ):
            min_id, max_id = sorted((clusters[a], clusters[b]))
            clusters = {
                i: min_id if cluster_id == max_id else cluster_id
                for i, cluster_id in clusters.items()
            }
    return clusters


def replace_words(text: str, *positions: int) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"edit{positions}".replace(" ", "")
    return " ".join(words)


@pytest.mark.parametrize(("elements", "scale"), [(3, 1_000.0), (400, 3.0), (50, 0.2)])
def test_minhash_estimates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    keys = np.sort(rng.integers(0, 2**64, elements, np.uint64))
    first, second = (
        WeightedSet(keys, rng.exponential(scale, elements)) for _ in range(2)
    )
    match_rate = np.mean(
        compute_minhash(first, 4_096) == compute_minhash(second, 4_096)
    )
    assert match_rate == pytest.approx(weighted_jaccard(first, second), abs=0.03)


def test_darts_are_consistent_across_rank_limits():
    shingles = shingle(("again and " * 40 + random_text(1, 60)).encode(), 5)
    low_rank_darts, _ = generate_darts(shingles, 3.3)
    darts, ranks = generate_darts(shingles, 40)
    assert set(low_rank_darts) == set(darts[ranks < 3.3])
    assert len(darts) == pytest.approx(40 * shingles.weights.sum(), rel=0.05)


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(bands=12, band_length=1)]
)
def test_clusters_match_brute_force_with_skew_chains_and_shared_passages(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr("guildhall.llm.near_duplicates.classes.TILE_MEMBERS", 5)
    base_text = random_text(1, 104)
    passage = random_text(2, 90)
    chain_words = random_text(3, 400).split()
    texts = [replace_words(base_text, 10 + i % 80) for i in range(60)] + [
        base_text
    ] * 60
    texts += [replace_words(base_text, 5 + i, 50 + i) for i in range(15)]
    texts += [f"{passage} {random_text(100 + i, 8 + i)}" for i in range(40)]
    texts += [
        f"{passage} {random_text(7, 30)} {random_text(200 + i, 6 + 3 * i)}"
        for i in range(8)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 12)]
    texts += [" ".join(random_text(4, 104).split()[:count]) for count in (104, 84, 67)]
    texts += ["echo " * 50, "echo " * 55, "echo " * 200]
    rows = list(enumerate(reversed(texts)))
    clusters_df = near_duplicate_classes(
        create_texts_df(spark, rows, "node", "root", "size"), similarity
    )
    assert collect_by_key(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        rows
    )


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark):
    text = random_text(1, 100)
    long_text = random_text(2, 200_000)
    unique_rows = [
        (1, None),
        (4, "two words"),
        (6, "two other"),
        (7, text),
        (7, long_text),
        (None, "alone"),
    ]
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (5, "two\twords"),
        (7, text),
        (None, text),
        (9, f"{long_text} more"),
    ]
    texts_df = create_texts_df(spark, [*duplicate_rows, *unique_rows], "node", "_place")
    assert_rows_equal(
        drop_near_duplicates(texts_df),
        [(*row, "extra", "extra") for row in unique_rows],
    )


def test_handles_empty_input(spark):
    assert near_duplicate_classes(create_texts_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_small_sample(spark, small_sample_dir):
    rows = (
        create_corpus_database(small_sample_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    clusters = brute_force_clusters(rows)
    sizes = Counter(clusters.values())
    expected = [
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    ]
    assert_rows_equal(queries.near_duplicates(spark, small_sample_dir), expected)

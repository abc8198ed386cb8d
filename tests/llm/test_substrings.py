"""Substring deduplication by distributed suffix sort matches a local brute-force implementation."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guildhall.llm import queries
from guildhall.llm.substrings import SortSettings, pieces, remove_repeats
from guildhall.llm.substrings.multikey import sort_suffixes
from tests.llm.support import create_corpus_database, random_text, create_texts_df
from tests.support.results import assert_rows_equal

two_letter_texts = st.text("ab", min_size=20, max_size=150).map(str.encode)


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed spans and retained bytes."""
    texts = [(text or "").encode() for _, text in rows]
    ngrams = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for (doc_id, _), text, doc_ngrams in zip(rows, texts, ngrams, strict=True):
        keep_mask = bytearray(b"\x01" * len(text))
        for start in (i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1):
            keep_mask[start : start + length] = bytes(length)
        removed_runs = (
            list(run)
            for keep, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not keep
        )
        spans = tuple((run[0], run[-1] + 1) for run in removed_runs)
        results.append((doc_id, len(text), spans, bytes(compress(text, keep_mask))))
    return results


def assert_dedup_matches_brute_force(spark, rows, length, sort=SortSettings()):
    docs_df = create_texts_df(spark, rows, "signature", "content", "spans", "kept")
    results = remove_repeats(docs_df, length, sort).collect()
    actual = [
        (i, size, tuple(map(tuple, spans)), bytes(retained))
        for i, size, spans, retained in results
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, length))


def brute_force_shared_positions(rows: list[tuple], length: int) -> list[list[int]]:
    """Return each row's word positions covered by an n-gram that also occurs in another row."""
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    ngrams = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    doc_freq = Counter(ngram for doc_ngrams in ngrams for ngram in set(doc_ngrams))
    starts = [
        [i for i, ngram in enumerate(doc_ngrams) if doc_freq[ngram] > 1]
        for doc_ngrams in ngrams
    ]
    return [
        sorted({start + i for start in doc_starts for i in range(length)})
        for doc_starts in starts
    ]


def assert_passages_match_brute_force(spark, rows, passage_words, sort=SortSettings()):
    def merge_into_spans(positions):
        runs = (
            list(run) for _, run in groupby(enumerate(positions), lambda p: p[1] - p[0])
        )
        return tuple((run[0][1], run[-1][1] + 1) for run in runs)

    docs_df = create_texts_df(spark, rows, "source", "passages")
    results = remove_repeats(docs_df, 400, sort, passage_words=passage_words).collect()
    actual = [
        (
            i,
            size,
            tuple(map(tuple, spans)),
            bytes(retained),
            tuple(map(tuple, passages)),
        )
        for i, size, spans, retained, passages in results
    ]
    expected = zip(
        brute_force_substring_dedup(rows, 400),
        brute_force_shared_positions(rows, passage_words),
        strict=True,
    )
    assert Counter(actual) == Counter(
        (*row, merge_into_spans(positions)) for row, positions in expected
    )


@settings(deadline=None)
@given(two_letter_texts, st.integers(8, 20))
def test_multikey_quicksort_orders_suffixes_and_marks_ties(text, length):
    ngrams = [text[i : i + length] for i in range(len(text) - length + 1)]
    order, is_tied = sort_suffixes(
        text, np.arange(len(ngrams)), np.array([len(ngrams)]), length
    )
    assert sorted(order) == list(range(len(ngrams)))
    assert [ngrams[i] for i in order] == sorted(ngrams)
    assert is_tied.tolist() == [ngrams.count(ngrams[i]) > 1 for i in order]


@pytest.mark.parametrize("length", [203, 400])
def test_sorts_suffixes_with_long_common_prefixes_and_marks_only_cross_document_ties(
    length,
):
    passage = random_text(1, 99).encode()
    text = b"".join(
        passage[:offset] + b"\0" + passage[offset:] for offset in range(0, 600, 37)
    )
    starts = np.arange(len(text) - length + 1)
    ngrams = [text[i : i + length] for i in starts]
    doc_ids = starts // 6_000
    doc_freq = Counter(ngram for ngram, _ in set(zip(ngrams, doc_ids, strict=True)))
    order, is_tied = sort_suffixes(
        text, starts, np.array([len(starts)]), length, doc_ids
    )
    assert [ngrams[i] for i in order] == sorted(ngrams)
    assert is_tied.tolist() == [doc_freq[ngrams[i]] > 1 for i in order]


@settings(deadline=None)
@given(two_letter_texts, st.integers(8, 12))
def test_chunks_cover_each_suffix_once_and_equal_ngrams_share_a_signature(text, length):
    signatures, covered = {}, []
    for signature, _, start, count, may_have_duplicates in pieces.split_into_chunks(
        text, length
    ):
        ngrams = [text[i : i + length] for i in range(start, start + count)]
        assert may_have_duplicates or len(set(ngrams)) == count
        assert {signatures.setdefault(ngram, signature) for ngram in ngrams} == {
            signature
        }
        covered += range(start, start + count)
    assert covered == list(range(len(text) - length + 1))


def test_deduplicates_edge_case_rows_at_400_byte_threshold(spark):
    at_threshold = random_text(1, 99)[:400]
    below_threshold = random_text(2, 99)[:399]
    repeated = random_text(3, 80)
    duplicate = random_text(4, 90)
    long_text = random_text(5, 30_000)
    split_text = random_text(6, 99)[:400]
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"({at_threshold})({below_threshold})"),
        (3, f"[{below_threshold}]"),
        (4, f"{repeated} and again {repeated}"),
        (5, "ab" * 201),
        (6, "cd" * 200 + "c"),
        (7, None),
        (8, ""),
        (9, duplicate),
        (9, duplicate),
        (9, random_text(7, 100)),
        (None, long_text),
        (10, long_text[65_000:66_000]),
        (11, "é" + "ü" * 300 + "😀"),
        (12, split_text),
        (13, split_text[:200]),
        (14, split_text[200:]),
        (15, "z" * 9_000),
    ]
    assert_dedup_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize(
    "sort", [SortSettings(40, samples_per_bucket=2), SortSettings(100, 7)]
)
def test_deduplicates_high_frequency_passages_across_buckets(spark, sort):
    rng, passage = random.Random(1), random_text(8, 8)

    def make_noise(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(0, 40)))

    rows = [
        (i, make_noise("xyz") + passage[i % 9 : 30 + i % 13] + make_noise("xyz"))
        for i in range(120)
    ]
    rows += [(i, make_noise("aaab") * 2) for i in range(120, 150)]
    rows += [(i, passage) for i in range(150, 220)]
    assert_dedup_matches_brute_force(spark, rows, 24, sort)


@pytest.mark.parametrize("rows", [[], [(1, random_text(1, 200))]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert_dedup_matches_brute_force(spark, rows, 400)


def test_detects_shared_passages_in_edge_case_rows(spark):
    repeated = random_text(1, 90)
    shared = random_text(2, 90)
    duplicate = random_text(3, 51)
    words = random_text(4, 70_000).split()
    rows = [
        (1, f"{repeated} and again {repeated}"),
        (2, f"{shared} and in part {shared[:400]}"),
        (3, shared),
        (4, duplicate),
        (4, duplicate),
        (4, random_text(5, 60)),
        (None, " ".join(words)),
        (None, "\t\r\n".join(words[65_500:65_620])),
        (5, "\u00a0".join(words[:60])),
        (6, " ".join(words[100:130])),
        (7, " ".join(words[130:160])),
        (8, "é " * 5_000),
        (9, None),
        (10, " \n"),
    ]
    assert_passages_match_brute_force(spark, rows, 51)


@pytest.mark.parametrize(
    "sort", [SortSettings(40, samples_per_bucket=2), SortSettings(800, 7)]
)
def test_distinguishes_shared_and_unshared_passages_across_buckets(spark, sort):
    rng = random.Random(2)

    def repeat_passage(seed, n_repeats):
        return " ".join(
            f"{random_text(seed, 8)} {rng.random()}" for _ in range(n_repeats)
        )

    rows = [(i, repeat_passage(i, 20)) for i in range(12)]
    rows += [(12 + i, repeat_passage(i, 1)) for i in range(6)]
    rows += [(i, repeat_passage(99, 1)) for i in range(20, 80)]
    rows += [(i, " ".join(rng.choices("abc", k=40))) for i in range(80, 110)]
    assert_passages_match_brute_force(spark, rows, 8, sort)


@pytest.mark.parametrize("rows", [[], [(1, random_text(1, 200))]])
def test_handles_input_without_shared_passages(spark, rows):
    assert_passages_match_brute_force(spark, rows, 51)


def test_query_reports_shared_passage_below_removal_threshold(spark, tmp_path):
    fifty_one_words = random_text(1, 51)
    fifty_words = random_text(2, 50)
    rows = [
        (1, f"a {fifty_one_words} b"),
        (2, f"c {fifty_one_words}"),
        (3, f"d {fifty_words}"),
        (4, f"e {fifty_words}"),
    ]
    create_texts_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.report_substring_dedup(spark, str(tmp_path))
    assert_rows_equal(
        result_df.select("doc_id", "n_removed", "n_shared_words"),
        [(1, 0, 51), (2, 0, 51), (3, 0, 0), (4, 0, 0)],
    )


def test_query_matches_brute_force_on_small_sample(spark, small_sample_dir):
    rows = (
        create_corpus_database(small_sample_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    reference = zip(
        brute_force_substring_dedup(rows, 400),
        brute_force_shared_positions(rows, 51),
        strict=True,
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
            len(shared),
        )
        for (doc_id, size, spans, retained), shared in reference
    ]
    assert_rows_equal(queries.report_substring_dedup(spark, small_sample_dir), expected)

"""Tests for language ID: Kneser-Ney correctness, holdout accuracy and rejection of unknown languages."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from guildhall.llm import queries
from guildhall.llm.language import (
    LanguageIdentifier,
    TrainingSettings,
    grams,
    train_identifier,
)
from guildhall.llm.language.kneser_ney import (
    ALPHABET_SIZE,
    KneserNey,
    compute_surprisals,
)
from guildhall.operators.frames import create_literal_df
from tests.llm.support import (
    create_corpus_database,
    random_text,
    create_texts_df,
    with_conflicting_columns,
)

# Two synthetic languages that share half of their letters.
LETTERS = {"aa": "abcdefgh", "bb": "efghijkö"}
LABELLED_COLUMNS = "text string, lang string"


def trigrams(text: str) -> Counter:
    padded = "\0\0" + "".join(map(chr, grams.symbols(text)))
    return Counter(padded[i : i + 3] for i in range(len(padded) - 2))


def reference_kneser_ney_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    next_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(count) for count in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    discounted = max(counts[ngram] - discount, 0)
    return (
        (discounted + discount * len(next_counts) * backoff_prob) / sum(next_counts)
        if next_counts
        else backoff_prob
    )


def estimate_model(counts: Counter) -> KneserNey:
    ngrams = np.array([list(map(ord, ngram)) for ngram in counts], np.uint32)
    return KneserNey.estimate(ngrams, np.array(list(counts.values())))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_text(i, 60, LETTERS[lang]), lang) for lang in LETTERS for i in range(60)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "cc"),
        ("123", "cc"),
        (random_text(1, 50), None),
        rows[0],
    ]
    return with_conflicting_columns(
        create_literal_df(spark, rows + edge_cases, LABELLED_COLUMNS), "gram", "count"
    )


def test_symbols_lowercases_text_and_collapses_non_letters():
    assert "".join(map(chr, grams.symbols(" Über--ALL 42\n"))) == "über all "


def test_entropy_matches_reference_across_chunk_boundaries(monkeypatch):
    counts = trigrams(random_text(1, 60, "abcde"))
    texts = [random_text(2, 9, "abcdez"), "", "a", random_text(3, 5)]
    monkeypatch.setattr(grams, "GRAMS_AT_ONCE", 7)
    predictions = LanguageIdentifier(3, {"aa": estimate_model(counts)}).judge(texts)
    for text_counts, (_, _, entropy, _, _) in zip(
        map(trigrams, texts), predictions, strict=True
    ):
        bits = sum(
            -n * math.log2(reference_kneser_ney_probability(counts, ngram))
            for ngram, n in text_counts.items()
        )
        assert entropy == (
            pytest.approx(bits / text_counts.total()) if text_counts else None
        )


@pytest.mark.parametrize("context", ["ab", "zb", "zz"])
def test_probabilities_sum_to_one(context):
    ngrams = np.array(
        [[*map(ord, context), symbol] for symbol in range(ALPHABET_SIZE)], np.uint32
    )
    model = estimate_model(trigrams(random_text(1, 60, "abcde")))
    assert np.exp2(-compute_surprisals([model], ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_texts_and_rejects_unknown_languages(spark, labelled):
    expected = [
        (random_text(900, 40, LETTERS["aa"]).upper(), "aa", False),
        (random_text(901, 3, LETTERS["bb"]), "bb", False),
        (random_text(902, 400_000, LETTERS["bb"]), "bb", False),
        (None, "und", True),
        ("", "und", True),
        ("12 + 3 = 15 😀", "und", True),
    ] * 2
    texts = [text for text, _, _ in expected] + [
        random_text(903, 50, "абвгдежз"),
        random_text(904, 50),
    ]
    texts_df = create_texts_df(spark, [(None, text) for text in texts], "verdict")
    *actual, cyrillic, latin = texts_df.select(
        train_identifier(labelled).verdict("text")
    ).collect()
    assert [(row[0].lang, row[0].rejected) for row in actual] == [
        row[1:] for row in expected
    ]
    assert all(0 <= row[0].score <= 1 for row in actual)
    assert all(row[0].rejected and row[0].lang in LETTERS for row in (cyrillic, latin))


def test_models_respect_ngram_limit(labelled):
    identifier = train_identifier(labelled, TrainingSettings(most_grams=2_000))
    assert all(
        900 < len(identifier.models[lang].shares[-1].hashes) <= 1_000
        for lang in LETTERS
    )
    assert identifier.judge([random_text(900, 30, LETTERS["bb"])])[0][0] == "bb"


def test_predicts_undetermined_without_training_data(labelled):
    prediction = train_identifier(labelled.limit(0)).verdict("text")
    assert {row[0].lang for row in labelled.select(prediction).collect()} == {"und"}


def test_query_is_accurate_on_holdout_samples(spark, sample_dir):
    labels = dict(
        create_corpus_database(sample_dir)
        .sql("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    rows = queries.predict_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        r.lang_pred == labels[r.doc_id] and not r.rejected for r in rows if r.held_out
    ]
    assert np.mean(is_correct) > 0.97

"""Text metrics are exact, EM recovers rule accuracies, and predictions match held-out labels."""

import random
from collections import Counter

import pytest

from guildhall.llm import queries
from guildhall.llm.definitions import BASIC_TEXT_COUNTS_SQL
from guildhall.llm.quality import score_quality
from guildhall.llm.quality.label_model import LabelModel
from guildhall.llm.quality.rules import BAD
from guildhall.llm.quality.signals import text_signals
from tests.llm.support import assert_matches_corpus_sql, random_text, create_texts_df
from tests.support.results import assert_rows_equal, collect_by_key

BASIC = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def random_sentences(seed: int) -> str:
    stop_words = ["the", "of", "and", "to", "in", "with"]
    lines = (
        random_text(seed + i, 11).replace(" ", f" {word} ", 1)
        for i, word in enumerate(stop_words)
    )
    return ".\n".join(lines) + "."


def test_basic_metrics_for_edge_case_texts(spark):
    cases = [
        (None, (0, 0, 0, 0, 0, True)),
        ("", (0, 0, 0, 0, 0, True)),
        (" \n\n \n", (0, 0, 0, 0, 0, True)),
        ("a b\x0b😀\x1f<#>", (2, 8, 3, 0, 0, True)),
        ("x\nx\nx \nx\r\nx", (5, 5, 0, 2, 5, True)),
        ("a a a", (3, 3, 0, 0, 0, True)),
        ("a b c d a b c e a b", (10, 10, 0, 0, 6, True)),
        ("ab c d x a bc d", (7, 9, 0, 0, 0, True)),
        ("z " * 25 + " ".join(map(str, range(10, 35))), (50, 75, 0, 0, 25, False)),
        ("z " * 26 + " ".join(map(str, range(10, 35))), (51, 76, 0, 0, 26, True)),
        (
            " ".join(map(str, range(10**5, 4 * 10**5))),
            (300_000, 1_800_000, 0, 0, 0, False),
        ),
        ("y " * 200_000, (200_000, 200_000, 0, 0, 200_000, True)),
    ]
    df = create_texts_df(
        spark, [(None, text) for text, _ in cases * 2], "n_words", "votes", "kept"
    )
    assert_rows_equal(
        score_quality(df).documents.select(BASIC), [metrics for _, metrics in cases * 2]
    )
    assert score_quality(df.limit(0)).documents.count() == 0


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(1)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    pattern_counts = Counter()
    for _ in range(20_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        pattern_counts[tuple(vote if rng.random() < 0.7 else 0 for vote in votes)] += 1
    model = LabelModel.fit(pattern_counts, len(accuracies))
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )


def test_drops_only_documents_with_multiple_negative_votes(spark):
    clean_rows = [(i, random_sentences(10 * i)) for i in range(1, 30)]
    unpunctuated = random_sentences(400).replace(".", "")
    # Synthetic text, deliberately corrupted for this test.
    all_caps = random_sentences(500).upper().replace(" ", "!! ")
    pipe_delimited = random_text(600, 80).replace(" ", " | ")
    numbers = " ".join(map(str, range(1_000, 1_080))) + "."
    with_code = f"{random_sentences(700)} Code {'1a23' * 10}."
    noisy_rows = [
        (40, unpunctuated),
        (50, all_caps),
        (60, pipe_delimited),
        (70, numbers),
        (80, with_code),
    ]
    df = create_texts_df(spark, clean_rows + noisy_rows)
    predictions = collect_by_key(score_quality(df).documents, "doc_id", "kept", "votes")
    assert {doc_id for doc_id, (is_kept, _) in predictions.items() if not is_kept} == {
        50,
        60,
        70,
    }
    assert BAD in predictions[40][1]


def test_text_signals_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    signals_df = queries.read_table(spark, sample_dir, "documents").select(
        text_signals("text")
    )
    plan = signals_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_query_matches_reference_sql_and_labels(spark, sample_dir):
    scored_df = queries.score_document_quality(spark, sample_dir)
    assert_matches_corpus_sql(
        scored_df.select("doc_id", *BASIC), BASIC_TEXT_COUNTS_SQL, sample_dir
    )
    labels_df = queries.read_table(spark, sample_dir, "labels")
    joined_df = (
        scored_df.drop("quality").where("NOT base_failed").join(labels_df, "doc_id")
    )
    retention_by_label = dict(
        joined_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05

"""Tests for each corpus pipeline stage, including edge-case rows and empty input."""

from collections import Counter

import corpus_pipeline
from guildhall.operators.frames import create_literal_df
from guildhall.storage.scratch import materialize
from tests.llm.support import DOCUMENT_COLUMNS, random_text, with_conflicting_columns


def test_each_stage_produces_expected_output(spark):
    texts = {i: random_text(i, 80, "abcdefgh") for i in range(60)}
    rows = [
        (i, text, "aa", "web" if i < 50 else "books", len(text))
        for i, text in texts.items()
    ]
    rows += [
        (100, None, "aa", "web", None),
        (101, "", None, None, 0),
        (102, random_text(1, 80, "абвгдежз"), None, "web", 1),
        (103, texts[0], "aa", "web", 1),
        (104, f"{texts[1]} abc", "aa", "web", 1),
        rows[2],
        # Synthetic email address.
        (None, f"{random_text(99, 80, 'abcdefgh')} ada@bad.de", None, None, None),
    ]
    docs_df = create_literal_df(spark, rows, DOCUMENT_COLUMNS)
    docs_df = with_conflicting_columns(
        docs_df, "verdict", "node", "key", "size", "copies", "n_tokens"
    )
    results = {}
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        results[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert id_counts["language_id"] == Counter([*texts, 103, 104, 2, None])
    assert id_counts["near_dedup"] == id_counts["pii"] == Counter([*texts, None])
    (redacted,) = [row for row in results["pii"] if row.text != texts.get(row.doc_id)]
    assert redacted.text.endswith(" [EMAIL]")
    assert (redacted.n_chars, redacted.lang, redacted.node) == (
        len(redacted.text),
        "aa",
        "extra",
    )
    assert id_counts["source_mix"][None] == 3
    assert Counter(row.source for row in results["source_mix"]) == {
        "books": 19,
        "web": 39,
        None: 3,
    }
    assert id_counts["packing"] == id_counts["source_mix"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_literal_df(spark, [], DOCUMENT_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Tests for row-level and column-level table comparison."""

import pytest
from pyspark.sql import functions as F

from guildhall.operators.comparison import (
    compare_columns,
    compare_rows,
    fingerprint,
    diff_by_checksum,
    summarize_comparison,
)
from guildhall.operators.frames import create_literal_df
from tests.support.results import assert_rows_equal
from tests.support.sessions import settings

SCHEMA = "key int, name string"
OLD_ROWS = [(1, "a"), (2, None), (3, None), (4, "d"), (5, "e"), (6, "f")]
NEW_ROWS = [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, None), (5, "E"), (7, None)]


@pytest.fixture
def tables(spark):
    return create_literal_df(spark, OLD_ROWS, SCHEMA), create_literal_df(
        spark, NEW_ROWS, SCHEMA
    )


def test_compare_rows_accounts_for_duplicate_counts(tables):
    comparison_df = compare_rows(*tables, ["key", "name"])
    assert_rows_equal(
        comparison_df.where("key <= 3"),
        [
            (1, "a", 1, 2, "count_differs"),
            (2, None, 1, 1, "same"),
            (3, None, 1, 0, "old_only"),
            (3, "c", 0, 1, "new_only"),
        ],
    )
    assert_rows_equal(summarize_comparison(comparison_df), [(6, 7, 2, 2 / 11)])


def test_two_empty_tables_match_fully(spark):
    empty_df = create_literal_df(spark, [], SCHEMA)
    assert_rows_equal(
        summarize_comparison(compare_rows(empty_df, empty_df, ["key"])),
        [(0, 0, 0, 1.0)],
    )


def test_fingerprint_is_sensitive_to_value_positions_and_boundaries(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    flat_df = create_literal_df(spark, rows, "first string, second string")
    nested_df = flat_df.selectExpr("map(1, array(first, second)) AS nested")
    for df in (flat_df, nested_df):
        assert df.select(fingerprint(df, df.columns)).distinct().count() == len(rows)


def test_checksum_diff_prunes_most_rows_of_nearly_identical_tables(spark):
    old_df = spark.range(20_000).selectExpr("id AS key", "string(id) AS name")
    new_df = old_df.selectExpr("key", "if(key = 7, NULL, name) AS name").where(
        "key != 8"
    )
    new_df = new_df.union(old_df.where("key = 9")).union(old_df.where("key = 9"))
    diff = diff_by_checksum(old_df, new_df, ["key"], old_df.columns)
    assert diff.old.count() == 20_000 - diff.equal_rows < 50
    mismatches_df = compare_rows(diff.old, diff.new, old_df.columns).where(
        "verdict != 'same'"
    )
    assert_rows_equal(
        mismatches_df.drop("verdict"),
        [(7, "7", 1, 0), (7, None, 0, 1), (8, "8", 1, 0), (9, "9", 1, 3)],
    )


@pytest.mark.parametrize("step", [1, 4, 100])
def test_query_plan_size_is_bounded_regardless_of_mismatch_count(spark, capsys, step):
    old_df = spark.range(20_000).selectExpr("id AS key", "string(id) AS name")
    new_df = old_df.selectExpr("key", f"if(key % {step} = 0, NULL, name) AS name")
    diff = diff_by_checksum(old_df, new_df, ["key"], old_df.columns)
    summary_df = summarize_comparison(
        compare_rows(diff.old, diff.new, old_df.columns), diff.equal_rows
    )
    assert_rows_equal(
        summary_df.drop("matching_share"), [(20_000, 20_000, 20_000 - 20_000 // step)]
    )
    with settings(spark, {"spark.sql.debug.maxToStringFields": "10000"}):
        diff.old.explain(extended=True)
    assert len(capsys.readouterr().out) < 10_000


def test_each_row_pair_has_one_outcome_per_column(tables):
    single_count_outcomes = "missing_in_new missing_in_old both_null null_in_old null_in_new different".split()
    expected = [
        ("name", "equal", 2),
        *(("name", outcome, 1) for outcome in single_count_outcomes),
    ]
    assert_rows_equal(compare_columns(*tables, ["key"], ["name"]), expected)


def test_grouped_tables_are_compared_without_extra_shuffle(spark, tables, capsys):
    old_df, new_df = (
        df.groupBy("key").agg(F.max("name").alias("name")) for df in tables
    )
    outcomes = "missing_in_new missing_in_old both_null null_in_old null_in_new different equal"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        comparison_df = compare_columns(old_df, new_df, ["key"], ["name"], grouped=True)
        comparison_df.explain()
        assert_rows_equal(
            comparison_df, [("name", outcome, 1) for outcome in outcomes.split()]
        )
    # Expect one shuffle per input groupBy, plus one to count the outcomes.
    assert capsys.readouterr().out.count("Exchange") == 3

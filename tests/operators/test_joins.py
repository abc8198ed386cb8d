"""Tests for join operators against pure Python nested-loop joins."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from guildhall.operators import joins
from guildhall.operators.frames import create_literal_df
from tests.support.raw_tables import parse_ts
from tests.support.results import assert_rows_equal


def test_only_null_safe_join_matches_null_keys(spark):
    left_df = create_literal_df(spark, [(1,), (2,), (None,)], "key int")
    right_df = create_literal_df(
        spark, [(1, "one"), (None, "null")], "key int, name string"
    )
    assert_rows_equal(
        joins.join_null_safe(left_df, right_df, ["key"]), [(1, "one"), (None, "null")]
    )
    assert_rows_equal(
        joins.join_summary(left_df, right_df, ["key"]),
        [(1, "one"), (2, None), (None, None)],
    )


def test_existence_flag_does_not_duplicate_rows(spark):
    left_df = create_literal_df(spark, [(1,), (2,), (None,)], "key int")
    right_df = create_literal_df(spark, [(1,), (1,), (None,)], "key int")
    flagged_df = joins.with_existence_flag(left_df, right_df, "key", "found")
    assert_rows_equal(flagged_df, [(1, True), (2, False), (None, False)])


def test_salted_left_join_handles_skewed_non_skewed_and_null_keys(spark, as_if_large):
    rng = Random(1)
    parents = [(rng.choice([None, *range(12)]), parent_id) for parent_id in range(30)]
    children = [
        (rng.choice([None, 0, 0, 1, 2, 3, 99]), child_id) for child_id in range(80)
    ]
    children.append((4, 80))
    expected = [
        (key, parent, child)
        for key, parent in parents
        for child in [c for k, c in children if k == key and k is not None] or [None]
    ]
    joined_df = joins.salted_left_join(
        create_literal_df(spark, parents, "key int, parent int"),
        create_literal_df(spark, children, "key int, child int"),
        "key",
        "child",
    )
    assert_rows_equal(joined_df, expected)


def test_salted_left_join_keeps_unmatched_parent_once_with_stale_skew_estimate(
    spark, as_if_large
):
    parents_df = create_literal_df(spark, [(1,), (2,)], "key bigint")
    children_df = create_literal_df(spark, [(2, 5)], "key bigint, child bigint")
    stale_children_df = spark.range(40).selectExpr("1 + id % 2 AS key", "id AS child")
    joined_df = joins.salted_left_join(
        parents_df, children_df, "key", "child", sized_by=stale_children_df
    )
    assert_rows_equal(joined_df, [(1, None), (2, 5)])


def test_join_shared_partners_finds_common_neighbors_from_either_side(spark):
    rng = Random(3)

    def generate_pairs():
        return {
            tuple(rng.choice([0, 0, 0, *range(9)]) for _ in range(2)) for _ in range(45)
        }

    pairs = generate_pairs()
    left_edges = generate_pairs()
    right_edges = generate_pairs()
    expected = [
        (a, b, c)
        for a, b in pairs
        for key, c in left_edges
        if key == a and (b, c) in right_edges
    ]
    joined_df = joins.join_shared_partners(
        create_literal_df(spark, [*pairs, (None, 0)], "a int, b int"),
        create_literal_df(spark, [*left_edges, (None, 0), (0, None)], "a int, c int"),
        create_literal_df(spark, [*right_edges, (0, None)], "b int, c int"),
        "c",
    )
    assert_rows_equal(joined_df, expected)


def test_band_join_includes_both_bounds_at_every_magnitude(spark):
    decimal_strings = "-999999999999.99 -1024 -1 -0.01 0 0.01 0.99 1 3 1023 1023.01 999999999999.99".split()
    values = [*map(Decimal, decimal_strings), None]
    bands = [(low, high) for low in values for high in values]
    expected = [
        (value, low, high)
        for value in values
        for low, high in bands
        if None not in (value, low, high) and low <= value <= high
    ]
    joined_df = joins.band_join(
        create_literal_df(spark, [(value,) for value in values], "value decimal(14,2)"),
        create_literal_df(spark, bands, "low decimal(14,2), high decimal(14,2)"),
        "value",
        "low",
        "high",
    )
    assert_rows_equal(joined_df, expected)


def test_semi_join_within_tolerance_is_inclusive(spark):
    rng, tolerance = Random(2), timedelta(hours=1)

    def generate_events(count):
        offsets = (
            timedelta(minutes=20 * rng.randrange(200), microseconds=rng.randrange(2))
            for _ in range(count)
        )
        return [
            (rng.choice([1, 2, None]), parse_ts("1969-12-30") + offset)
            for offset in offsets
        ]

    left_rows = generate_events(400)
    right_rows = generate_events(50)
    expected = [
        (key, ts)
        for key, ts in left_rows
        if key
        and any(
            key == right_key and abs(ts - right_ts) <= tolerance
            for right_key, right_ts in right_rows
        )
    ]
    dfs = (
        create_literal_df(spark, rows, "key int, ts timestamp_ntz")
        for rows in (left_rows, right_rows)
    )
    assert_rows_equal(joins.semi_join_within(*dfs, "key", "ts", tolerance), expected)


@pytest.mark.parametrize(("words", "most_rows"), [(1 << 20, 1_010), (64, 30_000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_undersized(
    spark, monkeypatch, words, most_rows
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    filtered_df = joins.bloom_prefilter(
        spark.range(100_000), spark.range(0, 100_000, 100), "id"
    )
    assert (
        filtered_df.where("id % 100 = 0").count() == 1_000
        and filtered_df.count() < most_rows
    )

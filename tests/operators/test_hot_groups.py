"""Tests for detecting skewed groups and splitting them into balanced, ordered range buckets."""

import pytest
from pyspark.sql import functions as F

from guildhall.functions.ordering import desc_integer, desc_timestamp, nulls_last
from guildhall.operators import hot_groups
from guildhall.operators.hot_groups import find_skewed_groups
from tests.support.results import assert_rows_equal

ROWS, HOT_ROWS = 60_000, 20_000


@pytest.fixture
def rows(spark, monkeypatch):
    """Return a DataFrame where a third of the keys are null and timestamps differ only by microseconds."""
    monkeypatch.setattr(hot_groups, "ROWS_PER_PIECE", 1000)
    return spark.range(0, ROWS, numPartitions=4).selectExpr(
        "id",
        "if(id % 3 = 0, NULL, id div 30) AS key",
        "timestamp_ntz '2024-03-10 02:30' + id % 7 * INTERVAL 1 MICROSECOND AS ts",
        "if(id % 5 = 0, NULL, 'é\"' || id % 4) AS text",
    )


def get_hot_group_bucket_stats(df, order_by):
    """Return the row count and the min and max sort key for each bucket of the skewed group."""
    skew = find_skewed_groups(df, ["key"], order_by)
    sort_key = F.struct(*order_by)
    buckets = df.where(skew.is_hot).groupBy(skew.piece.alias("piece"))
    stats_df = buckets.agg(F.count("*"), F.min(sort_key), F.max(sort_key))
    return stats_df.sort("piece").drop("piece").collect()


def test_non_skewed_groups_are_not_split(rows):
    assert find_skewed_groups(rows.dropna(subset="key"), ["key"], ["id"]) is None
    skew = find_skewed_groups(rows, ["key"], ["id"])
    assert_rows_equal(
        rows.dropna(subset="key").select(skew.is_hot, skew.piece).distinct(),
        [(False, 0)],
    )


@pytest.mark.parametrize(
    "order",
    [
        lambda: ["ts", "id"],
        lambda: [desc_timestamp(F.col("ts")), desc_integer("id")],
        lambda: [*nulls_last("text"), "id"],
    ],
    ids=["ascending", "descending", "nulls_last"],
)
def test_buckets_have_bounded_size_and_follow_sort_order(rows, order):
    sizes, min_keys, max_keys = zip(
        *get_hot_group_bucket_stats(rows, order()), strict=True
    )
    assert sum(sizes) == HOT_ROWS
    assert max(sizes) < 2.5 * hot_groups.ROWS_PER_PIECE
    assert all(
        prev_max < next_min
        for prev_max, next_min in zip(max_keys[:-1], min_keys[1:], strict=True)
    )


def test_buckets_stay_balanced_when_split_points_are_capped(rows, monkeypatch):
    monkeypatch.setattr(hot_groups, "MAX_CUTS", 18)
    sizes = [size for size, *_ in get_hot_group_bucket_stats(rows, ["id"])]
    assert len(sizes) <= 10 and sum(sizes) == HOT_ROWS
    assert max(sizes) < 2 * ROWS / hot_groups.MAX_CUTS

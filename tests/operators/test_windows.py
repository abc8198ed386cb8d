"""Tests for ranking and sequence operators against pure Python, with and without skew bucketing."""

import math
from collections import defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from guildhall.functions.ordering import desc_integer
from guildhall.operators import sequences
from guildhall.operators.frames import create_literal_df
from guildhall.operators.quantiles import compute_exact_quantiles
from guildhall.operators.ranking import get_first_per_key, flag_first
from tests.support.results import assert_rows_equal

_random = Random(7)
ROWS = [
    (
        row_id,
        _random.choice(["hot", "hot", None, f"key {_random.randrange(40)}"]),
        _random.choice([None, *range(-5, 20)]),
    )
    for row_id in range(600)
]


@pytest.fixture(autouse=True, params=["in_pieces", "whole"])
def group_size(request):
    if request.param == "in_pieces":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def rows(spark):
    return create_literal_df(spark, ROWS, "id int, key string, value int")


def value_desc_order():
    return [desc_integer("value"), F.col("id")]


def group_and_sort_rows(rows=ROWS):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-math.inf if row[2] is None else -row[2], row[0])
    ):
        groups[row[1]].append(row)
    return groups


def test_get_first_per_key(rows):
    expected = [group[0] for group in group_and_sort_rows().values()]
    assert_rows_equal(get_first_per_key(rows, ["key"], value_desc_order()), expected)


def test_flag_first_keeps_all_rows(rows):
    flagged_df = flag_first(
        rows, ["key"], [F.desc_nulls_first("value")], ["id"], "is_first"
    )
    groups = group_and_sort_rows()
    assert_rows_equal(flagged_df, [(*row, row == groups[row[1]][0]) for row in ROWS])


def test_rank_within_has_no_gaps(rows):
    groups = group_and_sort_rows().values()
    expected = [
        (*row, rank) for group in groups for rank, row in enumerate(group, start=1)
    ]
    assert_rows_equal(
        sequences.rank_within(rows, ["key"], value_desc_order(), "rank"), expected
    )


def test_ranks_are_independent_of_bucket_boundaries(spark, rows):
    sizing_df = spark.range(90).selectExpr(
        "int(id) AS id", "'hot' AS key", "int(id - 40) AS value"
    )
    groups = sequences.OrderedGroups.of(
        rows, ["key"], value_desc_order(), sized_by=sizing_df
    )
    expected = [
        (*row, rank)
        for g in group_and_sort_rows().values()
        for rank, row in enumerate(g, 1)
    ]
    assert_rows_equal(groups.calculate(rank=sequences.row_number()).rows(), expected)


def test_window_functions_span_buckets_emptied_by_filter(rows):
    windowed_groups = (
        sequences.OrderedGroups.of(rows, ["key"], value_desc_order())
        .where(F.isnull("value") | ~F.col("value").between(0, 15))
        .calculate(
            before=sequences.lag("value"),
            after=sequences.lead("value"),
            so_far=sequences.running_total(F.col("value")),
            total=sequences.group_total(F.col("value")),
        )
    )
    expected = []
    for group in group_and_sort_rows(
        [row for row in ROWS if row[2] not in range(16)]
    ).values():
        values = [None, *(row[2] for row in group), None]
        filled_values = [value or 0 for value in values]
        expected += [
            (
                *row,
                values[i - 1],
                values[i + 1],
                sum(filled_values[: i + 1]),
                sum(filled_values),
            )
            for i, row in enumerate(group, start=1)
        ]
    assert_rows_equal(windowed_groups.rows(), expected)


def test_exact_quantiles(spark):
    input_rows = [*ROWS, (600, "no values", None)]
    probabilities = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    expected = []
    for key, group in group_and_sort_rows(input_rows).items():
        values = sorted(row[2] for row in group if row[2] is not None)
        ranks = (
            math.ceil(probability * len(values))
            for probability in probabilities.values()
        )
        quantiles = [values[rank - 1] if values else None for rank in ranks]
        expected.append((key, len(group), len(values), *quantiles))
    df = create_literal_df(spark, input_rows, "id int, key string, value int")
    assert_rows_equal(
        compute_exact_quantiles(df, ["key"], "value", probabilities), expected
    )

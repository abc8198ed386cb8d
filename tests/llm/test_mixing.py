"""Tests that a data mix meets its targets exactly overall, and approximately throughout its schedule."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from guildhall.llm import queries
from guildhall.llm.mixing import (
    assign_cyclic_weights,
    golden_stride,
    plan_mix,
    resample_documents,
)
from guildhall.operators.frames import create_literal_df
from tests.llm.support import create_corpus_database, with_conflicting_columns
from tests.support.results import assert_rows_equal

SIZE_COLUMNS = "doc_id long, source string, size long"
BLOCK_SIZE = 16


def reference_mixing_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: 1 + index % 3 for index, name in enumerate(source_names)
    }, {}
    while weights:
        size_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            name: 3 * sizes[name]
            for name in weights
            if size_per_weight * weights[name] > 3 * sizes[name]
        }
        targets |= capped_targets or {
            name: size_per_weight * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_plan_meets_targets(plan_rows, rows):
    targets = reference_mixing_targets(rows)
    sampled_sizes = Counter()
    epochs = defaultdict(list)
    assert Counter((r.doc_id, r.source, r.size) for r in plan_rows) == Counter(
        (doc_id, source, size or 0) for doc_id, source, size in rows
    )
    for row in plan_rows:
        assert (
            row.target == pytest.approx(targets[row.source])
            and row.taken <= 3 * row.size
        )
        sampled_sizes[row.source] += row.taken
        epochs[row.source] += [row.taken / row.size] if row.size else []
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert all(
        max(doc_epochs) - min(doc_epochs) <= 1
        for doc_epochs in epochs.values()
        if doc_epochs
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["hot"] * 300
        + ["Z"] * 80
        + ["é"] * 90
        + [None] * 70
        + ["small"] * 25
        + ["", "😀"]
    )
    regular_rows = [(i, source, rng.randint(1, 40)) for i, source in enumerate(sources)]
    edge_cases = [
        (None, "Z", 9),
        (900, "Z", None),
        (901, "nothing", 0),
        (902, "hot", 3_000),
    ]
    return regular_rows + edge_cases + [(903, "é", 11)] * 3


@pytest.fixture(scope="module")
def frame(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, SIZE_COLUMNS), "key", "weight", "step", "copy"
    )


@pytest.fixture(scope="module")
def mix(frame):
    return plan_mix(
        frame, assign_cyclic_weights(frame, (1, 2, 3)), block_size=BLOCK_SIZE
    )


def test_golden_stride_is_coprime_with_length():
    assert all(
        math.gcd(golden_stride(n), n) == 1 for n in (*range(1, 300), 30_030, 10**12)
    )


def test_targets_are_capped_redistributed_and_met(mix, rows):
    assert_plan_meets_targets(mix.documents.collect(), rows)


def test_schedule_has_equal_blocks_and_balanced_prefixes(mix):
    slots = mix.schedule.groupBy("slot", "source").sum("length").sort("slot").collect()
    assert [slot for slot, _, _ in slots] == list(range(len(slots)))
    assert (
        max(Counter(source for _, source, size in slots if size != BLOCK_SIZE).values())
        == 1
    )
    totals = Counter(source for _, source, _ in slots)
    running_counts = Counter()
    for slot, source, _ in slots:
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - n * (slot + 1) / len(slots)) < 4
            for s, n in totals.items()
        )


def test_schedule_is_independent_of_partitioning(frame, mix, as_if_large):
    repartitioned_mix = plan_mix(
        frame.repartition(7),
        assign_cyclic_weights(frame, (1, 2, 3)),
        block_size=BLOCK_SIZE,
    )
    assert_rows_equal(repartitioned_mix.schedule, mix.schedule.collect())


def test_resampling_repeats_whole_documents_as_planned(frame, mix):
    resampled_df = resample_documents(frame, F.col("size"), mix)
    assert resampled_df.columns == frame.columns
    copy_counts = Counter(row.doc_id for row in resampled_df.collect())
    for row in mix.documents.where(
        "size > 0 AND doc_id IS DISTINCT FROM 903"
    ).collect():
        assert copy_counts[row.doc_id] == math.floor(row.taken / row.size + 0.5)


def test_source_without_weight_is_not_sampled(spark):
    documents_df = create_literal_df(spark, [(1, "a", 10), (2, "b", 90)], SIZE_COLUMNS)
    weights_df = create_literal_df(
        spark, [("a", 1.0), ("c", 5.0)], "source string, weight double"
    )
    assert_rows_equal(
        plan_mix(documents_df, weights_df).documents.select("doc_id", "taken"),
        [(1, 30), (2, 0)],
    )


def test_handles_empty_input(frame):
    assert (
        plan_mix(
            frame.limit(0), assign_cyclic_weights(frame.limit(0), [1])
        ).documents.count()
        == 0
    )


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    documents = (
        create_corpus_database(sample_dir)
        .sql("SELECT doc_id, source, text FROM documents")
        .fetchall()
    )
    rows = [
        (doc_id, source, len(text.encode().split()))
        for doc_id, source, text in documents
    ]
    assert_plan_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)
